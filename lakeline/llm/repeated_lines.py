"""Removal of lines that an earlier document already holds.

Lines are hashed and dealt to tasks by ranges of the hash.  Sorted there by hash,
document and position, each hash's first document comes first, so one pass over
the rows tells which lines repeat.  What leaves the pass is no text but one
compressed bitmap per document, which marks the lines to keep.

Lines that repeat within one batch of documents are settled before the shuffle.
However common a line is, a batch sends it once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.batches import by_size, values

BATCH = 1 << 24  # bytes of text whose lines are compared before the shuffle
_LINES = "high long, low long, document long, text_id long, lines array<int>, n_lines int"
_SCHEMA = pa.schema(
    [("high", pa.int64()), ("low", pa.int64()), ("document", pa.int64()), ("text_id", pa.int64()), ("lines", pa.list_(pa.int32())), ("n_lines", pa.int32())]
)


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return line.strip().lower()


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(starts, len(values)).astype(np.int32), pa.array(values, pa.int32()))


def _opens(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it, in any column."""
    changed = np.ones(len(columns[0]), bool)
    if len(changed):
        changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return changed


def _hashed_lines(batch: pa.RecordBatch, least: int) -> Iterator[pa.RecordBatch]:
    """A row per key and document not settled in this batch, and a row per document with the lines that are."""
    digests, rows, places, counts = [], [], [], []
    for row, text in enumerate(values(batch, "text")):
        lines = text.split(b"\n")
        counts.append(len(lines))
        for place, line in enumerate(lines):
            key = line_key(line)
            if _long_enough(key, least):
                digests.append(xxhash.xxh3_128_digest(key))
                rows.append(row)
                places.append(place)
    hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    documents, text_ids = (batch.column(c).to_numpy() for c in ("document", "text_id"))
    rows, places = np.array(rows, np.int64), np.array(places, np.int32)
    order = np.lexsort((documents[rows], hashes[:, 1], hashes[:, 0]))
    high, low, rows, places = hashes[order, 0], hashes[order, 1], rows[order], places[order]
    opens = _opens(high, low)
    first = documents[rows][np.maximum.accumulate(np.where(opens, np.arange(len(rows)), 0))] if len(rows) else rows
    repeats = documents[rows] != first

    open_ = ~repeats
    starts = np.flatnonzero(_opens(high[open_], low[open_], rows[open_]))
    own = rows[open_][starts]
    columns = [high[open_][starts], low[open_][starts], documents[own], text_ids[own]]
    yield pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), _lists(places[open_], starts), pa.nulls(len(own), pa.int32())], schema=_SCHEMA
    )

    order = np.argsort(rows[repeats], kind="stable")
    starts = np.searchsorted(rows[repeats][order], np.arange(len(counts)))
    columns = [text_ids, documents, documents, text_ids]
    yield pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), _lists(places[repeats][order], starts), pa.array(counts, pa.int32())], schema=_SCHEMA
    )


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash and document, those whose hash an earlier document has, and the documents' own."""
    before = None  # the last hash and its first document
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, documents = (batch.column(c).to_numpy() for c in ("high", "low", "document"))
        opens = _opens(high, low)
        first = documents[np.maximum.accumulate(np.where(opens, np.arange(len(high)), 0))]
        if before and before[:2] == (high[0], low[0]):
            later = np.flatnonzero(opens[1:])
            first[: later[0] + 1 if len(later) else None] = before[2]
        before = high[-1], low[-1], first[-1]
        yield batch.filter(pa.array((documents != first) | batch.column("n_lines").is_valid().to_numpy(zero_copy_only=False)))


def _named(documents: DataFrame) -> DataFrame:
    """The texts with the numbers that name them: documents without an id count as one, after all others."""
    return documents.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("document"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("text_id", F.xxhash64("text"))


def line_bitmaps(documents: DataFrame, least: int = 10) -> DataFrame:
    """Which lines of each text to keep: ``document``, ``text_id``, ``n_lines``, ``n_dropped`` and ``keep``.

    A line goes if a document with a smaller ``doc_id`` has a line with the same
    key (:func:`line_key`) of at least ``least`` characters.  ``keep`` is a
    compressed bitmap with a bit per line, to be read by :func:`kept_lines`.
    """
    session = documents.sparkSession
    ranges = int(session.conf.get("spark.sql.shuffle.partitions"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", BATCH):
            yield from _hashed_lines(batch, least)

    @F.pandas_udf("binary")
    def bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
        found = []
        for count, lines in zip(n_lines, dropped):
            keep = np.ones(count, bool)
            keep[lines] = False
            found.append(zlib.compress(np.packbits(keep).tobytes()))
        return pd.Series(found, dtype=object)

    rows = _named(documents).select("document", "text_id", "text").mapInArrow(hashed, _LINES)
    # Hashes are spread evenly, so equal ranges of them hold about equally many.
    part = F.expr(f"cast(((shiftright(high, 32) + 2147483648) * {ranges}) div 4294967296 as int)")
    dealt = rows.repartitionById(ranges, part).sortWithinPartitions("high", "low", "document", "lines")
    found = dealt.mapInArrow(_later_lines, _LINES).groupBy("document", "text_id")
    marked = found.agg(F.max("n_lines").alias("n_lines"), F.array_distinct(F.flatten(F.collect_list("lines"))).alias("dropped"))
    return marked.select("document", "text_id", "n_lines", F.size("dropped").alias("n_dropped"), bitmap("n_lines", "dropped").alias("keep"))


def kept_lines(text: str, keep: bytes) -> str:
    """The lines of a text that its bitmap marks, joined as they were."""
    lines = text.split("\n")
    marks = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join(line for line, mark in zip(lines, marks.tolist()) if mark)


def drop_repeated_lines(documents: DataFrame, least: int = 10) -> DataFrame:
    """``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``text`` without the lines that earlier documents hold.

    One row per input row.  Null texts count as empty, which is one empty line.
    Rows that share an id count as one document and lose nothing to each other;
    those without an id are one document after all others.  Other columns are ignored.
    """

    @F.pandas_udf("string")
    def keep(texts: pd.Series, dropped: pd.Series, bitmaps: pd.Series) -> pd.Series:
        return pd.Series([kept_lines(t, b) if n else t for t, n, b in zip(texts, dropped, bitmaps)], dtype=object)

    marked = _named(documents).join(line_bitmaps(documents, least), ["document", "text_id"])
    return marked.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"), keep("text", "n_dropped", "keep").alias("text"))
