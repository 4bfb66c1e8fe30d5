import numpy as np
from pyspark.sql import functions as F

from stowage.llm.language_id import held_out, learn_languages, predicted_languages, predicted_languages_job, present_grams, scaled
from stowage.session import read_table


def test_kernel_counts_shared_grams():
    a, b = "abcab", "xabc"
    expected = 0
    for n in (1, 2, 3):
        grams = [{t[i : i + n] for i in range(len(t) - n + 1)} for t in (a, b)]
        expected += len(grams[0] & grams[1]) / np.sqrt(len(grams[0]) * len(grams[1])) / 3
    rows = scaled(np.stack([present_grams(a), present_grams(b)]))
    assert np.isclose(rows[0] @ rows[1], expected) and np.isclose(rows[0] @ rows[0], 1)


def test_odd_rows(spark):
    rows = [(i, "das ist ein haus und der garten " * (i % 3 + 1), "de") for i in range(40)]
    rows += [(i + 40, "the house is by the garden with trees " * (i % 3 + 1), "en") for i in range(40)]
    rows += [(100, None, "en"), (101, "", "de"), (102, "12 % ½ ² Ⅷ ① !", None), (None, "the trees", "en"), (103, "der garten", None), (103, "der garten", None)]
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    found = predicted_languages(df, learn_languages(df, F.lit(True))).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert [by_id[i].lang_pred for i in (100, 101, 102, None, 103, 0, 40)] == ["und", "und", "und", "en", "de", "de", "en"]
    unlearned = learn_languages(df, F.lit(False))
    assert {r.lang_pred for r in predicted_languages(df, unlearned).collect()} == {"und"}
    assert predicted_languages(df.limit(0), unlearned).count() == 0


def test_held_out_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    found = predicted_languages_job(spark, f"{data_root}/sf0.01")
    assert found.count() == docs.count()
    rows = found.where("held_out").join(docs.select("doc_id", "lang", held_out().alias("expected")), "doc_id").collect()
    assert all(r.expected for r in rows) and len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows if r.lang]) > 0.95
