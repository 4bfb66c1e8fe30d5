import random

import numpy as np
import pytest

from stowage.llm import minhash_join
from stowage.llm.minhash_join import Likeness, near_duplicates, near_duplicates_job
from stowage.session import read_table

SCHEMA = "doc_id long, text string"


def shingles(text, words):
    found = (text or "").encode().lower().split()
    width = min(words, len(found))
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()


def expected(rows, likeness, reachable, all_pairs):
    sets = {i: shingles(t, likeness.words) for i, t in rows}
    links = [
        (a, b) for a, b in all_pairs([i for i in sets if sets[i]])
        if 100 * len(sets[a] & sets[b]) >= likeness.percent * len(sets[a] | sets[b])
    ]
    component = reachable(sets, links)
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("likeness", [Likeness(), Likeness(words=3, percent=85)])
def test_edited_copies_match_brute_force(spark, reachable, all_pairs, likeness, monkeypatch):
    monkeypatch.setattr(minhash_join, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(minhash_join, "BLOCK_SETS", 16)
    draw = random.Random(5)
    rows = []
    for group in range(6):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(20, 200))]
        for _ in range(40):
            share = draw.random() * 0.12
            rows.append((len(rows), " ".join(f"x{draw.randrange(9999)}" if draw.random() < share else w for w in base)))
    assert result(near_duplicates(spark.createDataFrame(rows, SCHEMA), likeness)) == expected(
        rows, likeness, reachable, all_pairs
    )


def test_odd_rows(spark):
    long_text = " ".join(str(i) for i in range(60_000))
    rows = [
        (7, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO\n"), (5, "two one"), (9, long_text),
        (8, long_text + " end"), (6, "É a b"), (10, "é a b"), (None, "one two"), (12, "same id one"), (12, "same id one"),
    ]
    df = spark.createDataFrame([(*r, True, "x") for r in rows], SCHEMA + ", kept boolean, component_id string")
    found = sorted(near_duplicates(df).collect(), key=str)
    assert len(found) == len(rows)
    by_id = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
    assert by_id[7] == (0, 7, True) and by_id[1] == (0, 1, True) and by_id[2] == (0, 2, True)
    assert by_id[3] == (1, 3, True) and by_id[4] == (1, 3, False) and by_id[5] == (1, 5, True)
    assert by_id[9] == (59_996, 8, False) and by_id[8][1:] == (8, True)
    assert by_id[6][2] and by_id[10][2] and by_id[None][1:] == (None, True) and by_id[12][1] == 12


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_documents_match_brute_force(spark, data_root, reachable, all_pairs):
    data_dir = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in read_table(spark, data_dir, "documents").collect()]
    assert result(near_duplicates_job(spark, data_dir)) == expected(rows, Likeness(3, 85), reachable, all_pairs)
