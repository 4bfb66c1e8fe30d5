import numpy as np
from pyspark.sql import functions as F

from stowage.llm.site_quality import LEAST_STRENGTH, _with_site_means, fit_quality, site_quality
from stowage.session import read_table

SCHEMA = "doc_id long, text string, source string, lang string"


def test_sparse_sites_are_drawn_to_what_is_expected(spark):
    draw = np.random.default_rng(2)
    rows, labels = [], []

    def add(site, path, good):
        words = [f"w{n}" for n in draw.integers(0, 300, 40)]
        rows.append((len(rows), " ".join(words if good else [w + "%%%" for w in words]), site, path))
        labels.append((rows[-1][0], int(good)))

    for i in range(600):
        add("good", "x" if i % 2 else "y", draw.random() < 0.95)
        add("poor", "x" if i % 2 else "y", draw.random() < 0.1)
    for i in range(2):
        add("small", "x", False)
    add("poor", "new", True)
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r.doc_id: r for r in site_quality(docs, model).collect()}
    overall = np.mean([r.evidence for r in found.values()])
    assert all((found[i].evidence > 0.5) == bool(good) for i, good in labels)
    assert found[0].expected > 0.9 and found[1].expected < 0.2
    assert found[1200].expected < overall  # one other document, of poor quality
    assert found[1200].expected > 0.02  # but that one's evidence is nearly 0
    assert found[1202].expected < 0.2  # a new path is judged by its host


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "a", None), (2, "", "a", None), (None, "text " * 70_000, "", "en")]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", evidence int, level_0 string")
    none = fit_quality(df, spark.createDataFrame([], "doc_id long, quality int"))
    found = site_quality(df, none).collect()
    assert len(found) == 4 and all(abs(r.quality - 0.5) < 1e-6 and r.kept is not None for r in found)
    assert site_quality(df.limit(0), none).count() == 0


def judged_one_by_one(evidence, paths, levels):
    """What the other documents lead to expect of each, worked out from the lists of its site and host."""
    expected = np.full(len(evidence), evidence.mean())
    for depth in range(1, levels + 1):
        sites = [evidence[[q[:depth] == p[:depth] for q in paths]] for p in paths]
        noise = np.mean([s.var() for s in sites])
        apart = np.var([s.mean() for s in sites]) - noise * len({p[:depth] for p in paths}) / len(paths)
        strength = max(noise / max(apart, noise * 1e-4), LEAST_STRENGTH)
        expected = np.array([(s.sum() - e + strength * x) / (len(s) - 1 + strength) for s, e, x in zip(sites, evidence, expected)])
    return expected


def test_site_means_equal_plain_ones_with_a_third_of_all_documents_on_one_host(spark):
    draw = np.random.default_rng(5)
    paths = [("big" if draw.random() < 0.33 else f"h{draw.integers(40)}", f"p{draw.integers(4)}") for _ in range(500)]
    evidence = draw.random(500)
    rows = spark.createDataFrame([(i, *p, float(e)) for i, (p, e) in enumerate(zip(paths, evidence))], "doc_id long, a string, b string, evidence double")
    found = [r.expected for r in _with_site_means(rows, ["a", "b"]).orderBy("doc_id").collect()]
    assert np.allclose(found, judged_one_by_one(evidence, paths, 2))


def test_documents_alone_on_their_sites(spark):
    rows = spark.createDataFrame([(i, f"h{i}", i / 10) for i in range(10)], "doc_id long, a string, evidence double")
    assert np.allclose([r.expected for r in _with_site_means(rows, ["a"]).collect()], 0.45)


def test_held_out_documents(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 > 0"))
    held_out = labels.where("doc_id % 3 = 0").select("doc_id", F.col("quality").alias("label"))
    rows = site_quality(docs, model).join(held_out, "doc_id").select("kept", "label").collect()
    good, poor = ([r.kept for r in rows if r.label == value] for value in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.2
