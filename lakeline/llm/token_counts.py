"""Token counts of whole texts by byte-pair merging, without producing the tokens.

A text is cut into units that no vocabulary piece can span.  Within a unit a
heap yields the adjacent pair of lowest rank, leftmost first, and a linked list
joins it, until no pair is in the vocabulary.  Each merge removes one symbol, so
the count is the initial symbols minus the merges.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.words import Memo

SPACE = "▁"


def merge_pairs(symbols: list[str | None], ranks: dict[str, float], joint: str = "") -> int:
    """Merge adjacent symbols in place, lowest rank first, and return the number of merges.

    ``ranks`` is keyed by the two symbols with ``joint`` between them.  The left
    symbol of a pair takes the merged text and the right one becomes ``None``.
    Equal ranks merge from the left.  Takes ``n log n`` steps.
    """
    rank = ranks.get
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [
        (r, i, i + 1, len(a) + len(b))
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if (r := rank(a + joint + b)) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        _, left, right, length = heappop(heap)
        a, b = symbols[left], symbols[right]
        if a is None or b is None or len(a) + len(b) != length:
            continue  # one of them has merged since
        symbols[left], symbols[right] = a + b, None
        merges += 1
        after[left] = following = after[right]
        if following < end:
            before[following] = left
        for i, j in ((before[left], left), (left, following)):
            if i >= 0 and j < end and (r := rank(symbols[i] + joint + symbols[j])) is not None:
                heappush(heap, (r, i, j, len(symbols[i]) + len(symbols[j])))
    return merges


class PieceCounter(Memo):
    """Counts the tokens of text units for a piece vocabulary with byte fallback."""

    unit = re.compile(r"\n| *[a-zA-Zà-ÿ]+(?=[.,*#%$&|<>;])| *[^ \n]+| +")

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    @classmethod
    def load(cls, path: str) -> PieceCounter:
        """Read the ranks of a SentencePiece byte-pair model's pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ranks = {
            model.id_to_piece(i): -model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        if any(SPACE in p.lstrip(SPACE) or "\n" in p or re.search(r"[a-zA-Zà-ÿ][.,*#%$&|<>;]", p) for p in ranks):
            raise ValueError("a piece of this model spans units")
        return cls(ranks)

    def compute(self, key: str) -> int:
        symbols = list(key.replace(" ", SPACE))
        initial = sum(1 if s in self.ranks else len(s.encode()) for s in symbols)
        return initial - merge_pairs(symbols, self.ranks)

    def count(self, text: str | None) -> int:
        """The number of tokens of a text; 0 for an empty or null one."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.unit.findall(" " + text.replace(SPACE, " "))))


def token_count(spark: SparkSession, text: Column, model: str) -> Column:
    """The number of tokens of ``text`` under the model file, as a column.

    The driver reads the model and broadcasts its ranks, whose size the
    vocabulary fixes.  Texts are counted whole; null counts as empty.
    """
    counter = spark.sparkContext.broadcast(PieceCounter.load(model))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter.value.count).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens.

    One row per input row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(documents.sparkSession, F.col("text"), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
