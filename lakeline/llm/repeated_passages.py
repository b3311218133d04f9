"""Removal of passages that an earlier document already holds.

A window is 50 consecutive words.  Windows with the same smallest 8-word hash
(their minimiser) that follow each other travel as one packed string to the
bucket of that hash, which brings equal windows together at a fraction of the
size.  There, sorting puts equal windows side by side with their first document.

Only what can repeat travels: a minimiser that a single document has is dropped
before any text moves, and of documents with equal texts only the first counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.components import kept
from lakeline.llm.words import hash_windows, hash_words, split_words

WINDOW, PART = 50, 8


def minimiser_runs(words: list[bytes], window: int = WINDOW, part: int = PART) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: the minimisers, first windows and numbers of windows."""
    least = hash_windows(hash_words(words), part)
    width = window - part + 1
    if len(least) < width:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    starts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    return least[starts].view(np.int64), starts.astype(np.int32), np.diff(starts, append=len(least)).astype(np.int32)


def _runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``minimiser``, ``start`` and ``windows`` of each run."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.iloc[low : low + 500]
                runs = [minimiser_runs(split_words(t)) for t in some["text"]]
                ids = np.repeat(some["doc_id"].to_numpy(), [len(r[0]) for r in runs])
                yield pd.DataFrame({"doc_id": ids} | {c: np.concatenate([r[i] for r in runs]) for i, c in enumerate(("minimiser", "start", "windows"))})

    return documents.select("doc_id", "text").mapInPandas(cut, "doc_id long, minimiser long, start int, windows int")


def _packed(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """The words under each run, as one string."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["runs"]):
                words = split_words(text)
                rows = [(doc_id, r["minimiser"], r["start"], b" ".join(words[r["start"] : r["start"] + r["windows"] + WINDOW - 1])) for r in own]
                yield pd.DataFrame(rows, columns=["doc_id", "minimiser", "start", "packed"])

    by_document = runs.groupBy("doc_id").agg(F.collect_list(F.struct("minimiser", "start", "windows")).alias("runs"))
    return documents.join(by_document, "doc_id").mapInPandas(pack, "doc_id long, minimiser long, start int, packed binary")


def _unpacked(packed: DataFrame) -> DataFrame:
    """Every window of the packed strings, by its hash."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                some = batch.iloc[low : low + 1000]
                windows = [hash_windows(hash_words(p.split()), WINDOW).view(np.int64) for p in some["packed"]]
                sizes = [len(w) for w in windows]
                starts = np.concatenate([np.arange(s, s + n, dtype=np.int32) for s, n in zip(some["start"], sizes)])
                yield pd.DataFrame(
                    {
                        "minimiser": np.repeat(some["minimiser"].to_numpy(), sizes),
                        "window": np.concatenate(windows),
                        "doc_id": np.repeat(some["doc_id"].to_numpy(), sizes),
                        "start": starts,
                    }
                )

    return packed.mapInPandas(unpack, "minimiser long, window long, doc_id long, start int")


def _repeats(sorted_windows: DataFrame) -> DataFrame:
    """Of windows sorted by hash and document, those that an earlier document has."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None  # the last window seen and its first document
        for batch in batches:
            keys = batch[["minimiser", "window"]].to_numpy()
            ids = batch["doc_id"].to_numpy()
            if not len(ids):
                continue
            opens = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
            first = ids[np.maximum.accumulate(np.where(opens, np.arange(len(ids)), 0))]
            if before and before[0] == keys[0].tolist():
                same = len(ids) if opens.sum() == 1 else int(np.flatnonzero(opens)[1])
                first[:same] = before[1]
            before = keys[-1].tolist(), first[-1]
            yield batch.loc[ids > first, ["doc_id", "start"]]

    return sorted_windows.mapInPandas(compare, "doc_id long, start int")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``starts``, the windows of a document that also start in one with a smaller id.

    ``documents`` has ``doc_id`` and ``text``, both never null.
    """
    runs = kept(_runs(documents))
    shared = runs.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    packed = _packed(documents, runs.join(shared.select("minimiser"), "minimiser"))
    # Equal windows have equal minimisers, so they meet in one bucket and sorting it is enough.
    windows = _unpacked(packed.repartition("minimiser")).sortWithinPartitions("minimiser", "window", "doc_id")
    return _repeats(windows).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    A word is removed if a window over it also starts in a document with a
    smaller ``doc_id``; all windows are judged on the input.  One row per input
    row.  Rows with a null id or text lose nothing; rows that share an id count
    as one document.  Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    usable = texts.filter("doc_id is not null and text is not null")
    digests = kept(usable.select("doc_id", F.md5("text").alias("digest")))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = kept(digests.join(first, "digest").filter("doc_id > first").select("doc_id").distinct())
    starts = repeated_windows(usable.join(copies, "doc_id", "left_anti"))
    marks = starts.withColumn("copy", F.lit(False)).unionAll(
        copies.select("doc_id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copy"))
    )

    @F.pandas_udf("n_words long, n_removed long, text string")
    def remove(texts: pd.Series, starts: pd.Series, copy: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, whole in zip(texts, starts, copy):
            words = split_words(text)
            gone = np.zeros(len(words) + 1, np.int64)
            if whole and len(words) >= WINDOW:
                gone[:] = 1
            elif own is not None and len(own):
                np.add.at(gone, own, 1)
                np.add.at(gone, np.asarray(own) + WINDOW, -1)
                gone = np.cumsum(gone)
            left = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    result = texts.join(marks, "doc_id", "left")
    return result.select("doc_id", remove(F.coalesce("text", F.lit("")), "starts", F.coalesce("copy", F.lit(False))).alias("x")).select("doc_id", "x.*")
