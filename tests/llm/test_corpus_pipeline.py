import corpus_pipeline
from stowage.session import read_table


def test_every_stage_takes_effect_and_keeps_columns(spark, data_root):
    data_dir = f"{data_root}/sf0.01"  # the smaller one has too few toxic documents to learn from
    docs = read_table(spark, data_dir, "documents")
    toxic = {r.doc_id for r in read_table(spark, data_dir, "labels").where("toxic = 1").collect()}
    items = [r.text for r in read_table(spark, data_dir, "benchmark").collect()]
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, data_dir), name)
        assert after.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in after.collect()}
        assert kept[name].keys() <= {r.doc_id for r in docs.select("doc_id").collect()}
        docs = after
    assert len(toxic & kept["toxicity"].keys()) <= 0.2 * len(toxic)
    lines = [x.strip().lower() for t in kept["line_dedup"].values() for x in set(t.split("\n")) if len(x.strip()) >= 10]
    assert len(lines) - len(set(lines)) <= 0.01 * len(lines)
    assert not [i for i in items for t in kept["decontamination"].values() if i in t]
    packed = corpus_pipeline.packed(spark, docs, data_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["decontamination"].keys()


def test_odd_documents_pass_through_all_stages(spark, data_root):
    rows = [(1, None, None, "a", "b", 0), (2, "", "en", "a", None, 1), (None, "no id", "en", "a", "x", None),
            (3, "some line that is shared", "en", "a", "b", 24), (4, "some line that is shared", "en", "a", "b", 24),
            (5, "word " * 50_000, "en", None, "b", 7), (6, "other text", "en", "a", "b", 10), (6, "other text", "en", "a", "b", 10)]
    schema = "doc_id long, text string, lang string, source string, kept string, n_chars long"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        count = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.saved(stage(spark, docs, f"{data_root}/sf0.001"), name)
        found = sorted(r.doc_id or 0 for r in docs.where("start = 0").collect())
        assert found == ([0, 1, 2, 3, 5, 6, 6] if count else [])
