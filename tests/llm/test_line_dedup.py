import hashlib
import random
from collections import defaultdict

from stowage.llm.line_dedup import keep_bitmaps, repeated_lines_job, unpack_bitmap, without_repeated_lines
from stowage.session import read_table

SCHEMA = "doc_id long, text string"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(rows, least=10):
    """doc_id: (number of lines, dropped lines, text left), by a plain search."""
    owners = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    found = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(owners[key(x)]) == i]
        found[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


def result(df):
    return {r.doc_id: (r.lines.n_lines, r.lines.n_dropped, r.text or "") for r in without_repeated_lines(df).collect()}


def test_common_lines_match_plain_search(spark):
    draw = random.Random(2)
    common = ["A very common line", "éèêéèêéèê", "éèêéèêéèêé", "short", " A VERY common Line\t", "another common line"]
    rows = []
    for i in range(400):
        lines = [draw.choice(common) if draw.random() < 0.6 else f"line number {draw.randrange(500)}" for _ in range(6)]
        rows.append((i, "\n".join(lines)))
    rows.append((1000, "a very common line\n" * 3000))
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert result(df) == expected(rows)
    for row in keep_bitmaps(df).where("n_dropped > 0").collect():
        assert unpack_bitmap(row.keep, row.n_lines).sum() == row.n_lines - row.n_dropped


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "some shared line\nx"), (5, "some shared line"), (None, "some shared line"),
            (6, "a repeated row of text"), (6, "a repeated row of text"), (7, "A repeated row of text\n y")]
    df = spark.createDataFrame([(*r, "e", 0) for r in rows], SCHEMA + ", keep string, n_lines int")
    found = without_repeated_lines(df)
    assert found.columns == [*df.columns, "lines"]
    kept = sorted(((r.doc_id or 0, r.text, r.lines.n_lines) for r in found.collect()), key=str)
    assert kept == sorted([
        (0, "some shared line", 1), (1, None, 1), (2, "", 1), (3, "\n\n", 3), (4, "some shared line\nx", 2), (5, "", 1),
        (6, "a repeated row of text", 1), (6, "a repeated row of text", 1), (7, " y", 2),
    ], key=str)
    assert without_repeated_lines(df.limit(0)).count() == 0


def test_all_documents(spark, data_root):
    rows = [(r.doc_id, r.text) for r in read_table(spark, f"{data_root}/sf0.001", "documents").collect()]
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in repeated_lines_job(spark, f"{data_root}/sf0.001").collect()}
    assert found == {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(rows).items()}
