import random

from stowage.llm.decontamination import benchmark_matches, decontaminated, decontaminated_job
from stowage.session import read_table

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"
QUESTION = "A train leaves {a} at 9 with 40 people. At the next stop {n} people leave {a} and {n} more get on. How many stay?"


def found(df):
    return {(r.doc_id, r.item_id) for r in df.collect()}


def test_reworded_parameters_are_caught_and_inconsistent_ones_are_not(spark):
    items = spark.createDataFrame([(1, QUESTION.format(a="Paris", n=12)), (2, "this short item has exactly seven words"), (3, "too short")], ITEMS)
    filler = "some words of other text come before this. "
    mixed = "A train leaves Rome at 9 with 40 people. At the next stop 7 people leave Oslo and 8 more get on. How many stay?"
    docs = spark.createDataFrame([
        (1, filler + QUESTION.format(a="Paris", n=12) + " " + filler), (2, filler + QUESTION.format(a="Berlin", n=77)),
        (3, filler * 40), (4, mixed), (5, "and this short item has exactly seven words, too short"), (6, None), (7, ""),
        (8, " ".join(QUESTION.format(a=a, n=n) for a, n in (("Lima", 3), ("Cairo", 5)))), (None, QUESTION),
    ], DOCS)
    assert found(benchmark_matches(docs, items)) == {(1, 1), (2, 1), (8, 1), (5, 2)}
    rows = {r.doc_id: (r.item_ids, r.kept) for r in decontaminated(docs.selectExpr("*", "1 AS item_id", "'x' AS hash"), items).collect()}
    assert rows[1] == ([1], False) and rows[3] == ([], True) and rows[None] == ([], True) and len(rows) == 9
    assert decontaminated(docs.limit(0), items).count() == 0
    assert decontaminated(docs, items.limit(0)).where("NOT kept").count() == 0


def test_equal_numbers_may_differ_in_a_copy_and_verbatim_parts_count(spark):
    fruit = "Tom has {} apples and {} pears in a basket and eats one of them. How many are left?"
    long = QUESTION.format(a="Paris", n=12)
    items = spark.createDataFrame([(1, fruit.format(3, 3)), (2, long)], ITEMS)
    docs = spark.createDataFrame([
        (1, fruit.format(5, 7)), (2, long.replace("leave Paris", "leave Oslo")), (3, long.replace("12 more", "13 more")),
        (4, long.replace("leaves Paris", "leaves Rome").replace("leave Paris", "leave Oslo")),
    ], DOCS)
    assert found(benchmark_matches(docs, items)) == {(1, 1), (2, 2), (3, 2)}


def test_long_quotes_of_a_small_part_are_caught(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(100)]
    items = spark.createDataFrame([(1, " ".join(words))], ITEMS)
    docs = spark.createDataFrame([
        (1, "before it " + " ".join(words[40:53]) + " after it"), (2, "before it " + " ".join(words[40:52]) + " after it"),
        (3, " ".join(words[:12] + ["other"] + words[12:24])),
    ], DOCS)
    assert [(r.doc_id, r.item_id, round(r.covered, 3)) for r in benchmark_matches(docs, items).collect()] == [(1, 1, 0.065)]


def test_short_items_with_many_lone_marks_are_caught(spark):
    sum_of_six = "( ( 12 + 7 ) * ( 3 - 1 ) ) / ( 4 + 2 ) = ?"
    docs = spark.createDataFrame([(1, f"What is {sum_of_six} Tell me.")], DOCS)
    assert found(benchmark_matches(docs, spark.createDataFrame([(1, sum_of_six)], ITEMS))) == {(1, 1)}


def test_items_of_a_few_words_are_caught_as_lines_or_sentences(spark):
    items = spark.createDataFrame(
        [(1, "Define photosynthesis briefly please"), (2, "What is 12 km?"), (3, "Stop! Go on"), (4, "Entropy"), (5, "..."), (6, "")], ITEMS
    )
    docs = spark.createDataFrame([
        (1, "Some text.\nDefine photosynthesis briefly please\nMore text"), (2, "First question: define photosynthesis briefly, please."),
        (3, "They had to define photosynthesis briefly please and go"), (4, "So. What is 12 km? It is far."), (5, "So. What is 13 km? What is 12 mi?"),
        (6, "| Entropy |\n| Heat |"), (7, "Entropy grows. They said: stop! go on."), (8, "... \n\n"), (9, "What is\n12 km?"),
        (10, "word " * 200_000 + ". Entropy"), (10, "word " * 200_000 + ". Entropy"), (11, "Heat and\nentropy"),
    ], DOCS)
    assert found(benchmark_matches(docs, items)) == {(1, 1), (2, 1), (4, 2), (6, 4), (7, 3), (9, 2), (10, 4), (11, 4)}


def test_passages_put_into_documents(spark, data_root):
    docs, items = (read_table(spark, f"{data_root}/sf0.001", n) for n in ("documents", "benchmark"))
    texts = {r.item_id: r.text for r in items.collect()}
    before = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()}
    held = {(d.doc_id, i) for d in docs.collect() for i, t in texts.items() if t in (d.text or "")}
    assert held <= before
    draw, rows, put = random.Random(3), [], set()
    clean = [r for r in docs.collect() if r.text and r.doc_id not in {d for d, _ in before}]
    for row in clean:
        words = row.text.split(" ")
        if draw.random() < 0.3:
            item, at = draw.choice(list(texts)), draw.randrange(len(words) + 1)
            words[at:at] = texts[item].split(" ")
            put.add((row.doc_id, item))
        rows.append((row.doc_id, " ".join(words)))
    assert found(benchmark_matches(spark.createDataFrame(rows, DOCS), items)) == put
    assert decontaminated_job(spark, f"{data_root}/sf0.001").count() == docs.count()
