import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stowage.llm.cutting_stock import patterns
from stowage.llm.packing import packed_sequences, packed_sequences_job
from stowage.session import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(pieces, texts, length):
    """Pieces hold all ids once, and sequences are filled from 0 without gaps; returns their number."""
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts.keys()
    for doc_id, parts in by_doc.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : at], "<u4").tobytes())
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= length
    return len(by_sequence)


def test_patterns_hold_the_demand_near_the_bound():
    sizes = np.array([3, 5, 8, 13, 21, 34])
    demand = np.array([900, 700, 500, 400, 300, 100])
    found = patterns(sizes, demand, 40)
    assert (sum(c * n for c, n in found) == demand).all()
    assert all(c @ sizes <= 40 for c, _ in found)
    assert sum(n for _, n in found) <= np.ceil(sizes @ demand / 40) + len(sizes)


@pytest.mark.parametrize("length", [64, 100])
def test_odd_rows(spark, length):
    texts = {i: "word " * (i % 90) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "a<|endoftext|>b É́", 1003: "z " * 5000, 1004: "word " * (length - 1)}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, length int")
    check(packed_sequences(df, PATH, length=length).collect(), texts, length)


def test_repeated_and_missing_ids(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (1, "d")], "doc_id long, text string")
    pieces = packed_sequences(df, PATH).collect()
    assert sorted(p.length for p in pieces) == [2, 2, 3, 3]
    assert sorted(p.offset for p in pieces) in ([0, 2, 4, 7], [0, 3, 6, 8], [0, 2, 5, 8], [0, 3, 5, 8], [0, 2, 5, 7], [0, 3, 5, 7])
    assert packed_sequences(df.limit(0), PATH).count() == 0


def test_all_documents(spark, data_root):
    texts = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/sf0.001", "documents").collect()}
    pieces = packed_sequences_job(spark, f"{data_root}/sf0.001").collect()
    sequences = check(pieces, texts, 4096)
    assert sum(p.length for p in pieces) >= 0.97 * 4096 * (sequences - 1)
