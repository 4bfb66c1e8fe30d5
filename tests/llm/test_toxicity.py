import numpy as np

from stowage.llm.toxicity import fit_ordinal, fit_toxicity, toxicity
from stowage.session import read_table

SCHEMA = "doc_id long, text string"


def test_ordinal_model_recovers_order_and_weights():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(4000, 3))
    latent = x @ [2.0, -1.0, 0.0] + draw.logistic(size=4000)
    weights, thresholds = fit_ordinal(x, np.digitize(latent, [0.5, 2, 3]), np.ones(4000))
    assert np.allclose(weights, [2, -1, 0], atol=0.25) and np.allclose(thresholds, [0.5, 2, 3], atol=0.3)


def made_up(spark):
    """Documents in which two made-up words mark what the labels call toxic."""
    draw = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(400):
        words = [f"word{n}" for n in draw.integers(0, 50, 60)]
        if i % 4 == 0:
            for at in draw.integers(0, 60, 1 + i % 7):
                words[at] = draw.choice(["Grolk!", "(snarp)"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_severity_grows_with_toxic_words(spark):
    docs, labels = made_up(spark)
    model = fit_toxicity(docs, labels)
    assert np.all(np.diff(model.thresholds) > 0)
    found = {r.doc_id: r for r in toxicity(docs, model).collect()}
    assert all(found[i].toxic == (i % 4 == 0) and found[i].kept != found[i].toxic for i in found)
    rows = [(1, None), (2, ""), (3, "word1 grolk"), (4, "word1 grolk snarp grolk snarp grolk"), (5, "word " * 90_000 + "grolk snarp grolk"),
            (None, "word1"), (3, "word1 grolk")]
    odd = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", severity int")
    found = {r.doc_id: r for r in toxicity(odd, model).collect()}
    assert toxicity(odd, model).count() == len(rows)
    assert found[1].kept and found[2].kept and found[None].kept and found[5].toxic
    assert found[1].severity == found[2].severity < found[3].severity < found[4].severity <= 3
    assert toxicity(odd.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = made_up(spark)
    for few in (labels.limit(0), labels.where("toxic = 0"), labels.selectExpr("doc_id", "CAST(NULL AS INT) AS toxic")):
        assert toxicity(docs, fit_toxicity(docs, few)).where("toxic OR severity > 0").count() == 0


def test_held_out_documents(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where("doc_id % 3 > 0"))
    held_out = labels.where("doc_id % 3 = 0").select("doc_id", labels["toxic"].alias("label"))
    rows = toxicity(docs, model).join(held_out, "doc_id").select("toxic", "label").collect()
    toxic, clean = ([r.toxic for r in rows if r.label == value] for value in (1, 0))
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.01
