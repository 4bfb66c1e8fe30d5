import uuid
from collections import Counter

import pytest

from stowage.functions.shared import store_functions
from stowage.operators import compare


def test_rows_left_over_on_both_sides(spark):
    schema = "a int, b string"
    one = [(1, "x"), (1, "x"), (None, "y"), (2, None), (3, "NULL")]
    two = [(1, "x"), (0, "y"), (2, None), (3, None), (1, "X")]
    frame = lambda rows: spark.createDataFrame(rows, schema)
    missing, extra = Counter(one) - Counter(two), Counter(two) - Counter(one)
    got = compare.compare_tables(frame(one), frame(two)).first()
    assert tuple(got) == (5, 5, sum(missing.values()), sum(extra.values()))
    assert tuple(compare.compare_tables(frame(one), frame(one[::-1])).first()) == (5, 5, 0, 0)
    assert tuple(compare.compare_tables(frame([]), frame(two)).first()) == (0, 5, 0, 5)
    assert compare.checksum(frame([(None, "y")])) != compare.checksum(frame([(0, "y")]))
    with pytest.raises(ValueError, match="types"):
        compare.compare_tables(frame(one), spark.range(3))


def test_a_missing_table_has_all_its_rows_missing(spark, tmp_dir):
    source, copy = (f"c_{uuid.uuid4().hex[:8]}" for _ in range(2))
    for db in (source, copy):
        spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_dir}/{db}'")
        spark.range(4).write.saveAsTable(f"{db}.Same")
    spark.range(3).write.saveAsTable(f"{source}.gone")
    found = compare.compare_databases(spark, source, copy).collect()
    assert sorted(map(tuple, found)) == [("gone", 3, 0, 3, 0), ("same", 4, 4, 0, 0)]


def test_another_session_calls_the_stored_rules(spark, tmp_dir):
    db = f"f_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_dir}/{db}'")
    clean, iso = store_functions(spark, db)
    store_functions(spark, db)  # storing them again replaces them
    cases = {" 1/5/2020\t": "2020-01-05", "12/31/1999": "1999-12-31", "02/30/2020": None, "1/1/20": None, "2020-01-05": None,
             "1/ 5/2020": None, "": None, "\n": None, "1/5/2020x": None}
    other = spark.newSession()
    rows = other.createDataFrame([(c,) for c in [*cases, None]], "v string")
    found = other.sql(f"SELECT v, {clean}(v) AS c, {iso}(v) AS d FROM {{rows}}", rows=rows)
    assert {r["v"]: r["d"] for r in found.collect()} == {**cases, None: None}
    assert all(r["c"] == (r["v"] and r["v"].strip(" \t\n")) for r in found.collect())
    assert "Python" not in found._jdf.queryExecution().toString()
