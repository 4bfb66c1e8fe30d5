import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stowage.llm.token_counts import MergeCounter, token_counts, token_counts_job
from stowage.llm.words import read_definition
from stowage.session import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)
COUNTER = MergeCounter(read_definition(PATH))
ODD_TEXTS = [
    "", " ", "It's  THE end, isn't it?", "a<|endoftext|>b <|startoftext|>", "don't.'ll 've'", "x.\x1cy \x1f", "é É Ä",
    "ΑΣ Σ", "İstanbul ǅ", "漢字かな交じり文 ١٢٣ 12 a1b2", "👩‍👩‍👧 🙂.", "  　​᠎ x\u0085y", "<|endoftext",
    "a" * 50_000, "ab,.,. .,", "\x00 ﻿q", "Ṩ ẛ̣ ﬁ",
]


def library(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts(text):
    assert COUNTER(text) == library(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aehilnorst '.,\n0")), max_size=60))
def test_any_text(text):
    assert COUNTER(text) == library(text)


def test_rows(spark):
    rows = [(1, None, 0), (2, "", 1), (2, "two words", 1), (None, "é " * 3000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(tuple(r) for r in token_counts(df, PATH).fillna({"doc_id": -1}).collect())
    assert found == [(-1, 9000, 3000, True), (1, 0, 0, False), (2, 0, 0, False), (2, 9, 2, False)]
    assert token_counts(df.limit(0), PATH).count() == 0


def test_all_documents(spark, data_root):
    texts = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/sf0.001", "documents").collect()}
    for row in token_counts_job(spark, f"{data_root}/sf0.001").collect():
        assert row.n_tokens == library(texts[row.doc_id])
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())
