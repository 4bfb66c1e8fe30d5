import random

from pyspark.sql import functions as F

from stowage.llm import components
from stowage.llm.components import connected_components


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_graphs_of_many_shapes_match_plain_search(spark, reachable):
    draw = random.Random(8)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(2000, i) for i in range(2001, 4500)] + [(i, 5000) for i in range(2500, 4900)]  # two centres, least and greatest
    loose = [(draw.randrange(6000, 9000), draw.randrange(6000, 9000)) for _ in range(1400)]
    links = chain + star + loose + [(7, 7), (8, 9), (9, 8), (8, 9)]
    draw.shuffle(links)
    real = [(a, b) for a, b in links if a != b]
    assert found(spark, links) == reachable({n for link in real for n in link}, real)
    assert found(spark, [(1, 1)]) == {}


def test_links_of_a_large_group_are_not_shuffled_by_its_centre(spark):
    edges = spark.createDataFrame([(1, i) for i in range(2, 3000)] + [(5000, 5001)], "high long, low long")
    least = edges.groupBy("high").agg(F.min("low").alias("least"), F.count("low").alias("links"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = components._handed_over(edges, least, edges.count())
        assert links.count() == edges.count()
        assert "BroadcastHashJoin" in links._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
