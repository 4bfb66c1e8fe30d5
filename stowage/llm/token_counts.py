"""Token counts by byte-pair merging, without making the tokens.

A piece of text starts as one symbol for each byte. The adjacent pair of lowest rank
is merged again and again; symbols form a linked list, and a heap holds the pairs that
can be merged. Every merge leaves one symbol less, so the count is the number of first
symbols less the number of merges, and no token ids are looked up.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.words import Kept, Pieces, kept_in_worker, read_definition, white_space_words
from stowage.session import read_table

WORDS_KEPT = 700_000


class MergeCounter:
    """Counts the tokens of texts under the byte-pair tokenizer in ``definition`` (a JSON tokenizer file's text)."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.end = model.get("end_of_word_suffix") or ""
        self.pieces = Pieces(definition)
        self.in_piece = Kept(self.merged_length)
        self.in_word = Kept(lambda word: sum(self.pieces.of(word, self.in_piece.__getitem__, lambda _: 1)), WORDS_KEPT)

    def __call__(self, text: str) -> int:
        return sum(map(self.in_word.__getitem__, white_space_words(text)))

    def merged_length(self, piece: str) -> int:
        """The number of symbols left of ``piece`` when no adjacent pair can be merged."""
        symbols = list(piece)
        symbols[-1] += self.end
        length, rank = len(symbols), self.rank.get
        following = list(range(1, length + 1))
        previous = list(range(-1, length - 1))
        pairs = [(r, i) for i in range(length - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(pairs)
        merges = 0
        while pairs:
            lowest, left = heapq.heappop(pairs)
            right = following[left]
            if symbols[left] is None or right == length or rank((symbols[left], symbols[right])) != lowest:
                continue  # one of the two has been merged since
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = None
            merges += 1
            after = following[left] = following[right]
            if after < length:
                previous[after] = left
                if (r := rank((merged, symbols[after]))) is not None:
                    heapq.heappush(pairs, (r, left))
            before = previous[left]
            if before >= 0 and (r := rank((symbols[before], merged))) is not None:
                heapq.heappush(pairs, (r, before))
        return length - merges


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit).

    ``tokenizer_path`` is a JSON file of a byte-pair tokenizer that drops white
    space. The counts are those of the tokenizers library for whole texts without
    added special tokens; special strings inside a text count as one token each. A
    null text counts as empty. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_in_worker(MergeCounter, definition.value)
        for batch in batches:
            text = batch.column("text").fill_null("")
            tokens = pa.array([counter(t.as_py()) for t in text], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(text).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with the word tokenizer in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, data_dir, "documents"), path)
