"""Benchmark items that leaked into training documents, found by greedy string tiling.

Documents and items that share a short run of words are compared: the longest
run of words not yet marked is marked in both, again and again.  An item whose
words are mostly marked has leaked, even if its parts stand in another order.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.words import Memo, hash_windows, split_words

SEED = 4
FOUND = "doc_id long, item_id long, coverage double, longest int"
# Thai, Lao, Myanmar, Khmer, Japanese and Chinese: scripts without spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_CHARACTER = re.compile(f"[{_UNSPACED}]")
# Vowel signs and tone marks of these scripts are no punctuation.
_MARKS = "".join(c for c in map(chr, range(0x0E00, 0x1800)) if _CHARACTER.match(c) and unicodedata.category(c)[0] == "M")
_PUNCTUATION = re.compile(rf"(?:[^\w{_MARKS}]|_)+")


class _TokenHashes(Memo):
    """Hashes of words without case and punctuation; 0 for a word of punctuation alone."""

    def compute(self, key: bytes) -> int:
        token = _PUNCTUATION.sub("", key.decode().lower())
        return xxhash.xxh3_64_intdigest(token) | 1 if token else 0


_TOKENS = _TokenHashes()


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, case and punctuation aside.

    In scripts without spaces every character is a word.
    """
    if text and not text.isascii():
        text = _CHARACTER.sub(r" \g<0> ", text)
    words = split_words(text)
    hashes = np.fromiter(map(_TOKENS.__getitem__, words), np.uint64, len(words))
    return hashes[hashes != 0]


def tile(document: np.ndarray, item: np.ndarray, shortest: int = SEED) -> tuple[int, int]:
    """Greedy string tiling: how many words of ``item`` get marked, and the longest run among them.

    Marks get hashes of their own, so no later match crosses them.  The length
    of the longest match is found by halving, as any match contains all shorter ones.
    """
    document, item = document.copy(), item.copy()
    marked, longest, fresh = 0, 0, 0
    high = min(len(document), len(item))
    while high >= shortest:
        low, top = shortest - 1, high
        while low < top:
            middle = (low + top + 1) // 2
            if np.isin(hash_windows(item, middle), hash_windows(document, middle)).any():
                low = middle
            else:
                top = middle - 1
        if low < shortest:
            break
        places: dict[int, list[int]] = {}
        for i, h in enumerate(hash_windows(document, low).tolist()):
            places.setdefault(h, []).append(i)
        taken_document, taken_item = np.zeros(len(document), bool), np.zeros(len(item), bool)
        for i, h in enumerate(hash_windows(item, low).tolist()):
            if h not in places or taken_item[i : i + low].any():
                continue
            at = next((p for p in places[h] if not taken_document[p : p + low].any()), None)
            if at is not None:
                taken_document[at : at + low] = taken_item[i : i + low] = True
        for array, taken in ((document, taken_document), (item, taken_item)):
            array[taken] = np.arange(fresh, fresh + taken.sum(), dtype=np.uint64) * np.uint64(2)
            fresh += int(taken.sum())
        marked += int(taken_item.sum())
        longest = max(longest, low)
        high = low
    return marked, longest


class Benchmark:
    """Items of a benchmark, with the runs of words that any match with them contains."""

    def __init__(self, items: list[tuple[int, str]]):
        found = [(i, tokens(text)) for i, text in items]
        self.items = [(i, t) for i, t in found if len(t) >= SEED]
        # Shorter items have no seed; they are looked up as a whole.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, t in found:
            if 0 < len(t) < SEED:
                self.short.setdefault(len(t), {}).setdefault(int(hash_windows(t, len(t))[0]), []).append(i)
        self.short_keys = {width: np.fromiter(whole, np.uint64, len(whole)) for width, whole in self.short.items()}
        seeds = [hash_windows(t, SEED) for _, t in self.items]
        owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        found = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(found, kind="stable")
        self.seeds, self.owners = found[order], owners[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[found & np.uint64((1 << 20) - 1)] = True

    def leaks(self, text: str | None, coverage: float) -> Iterator[tuple[int, float, int]]:
        """Items of which at least ``coverage`` is in the text, with that share and the longest run."""
        words = tokens(text)
        for width, keys in self.short_keys.items():
            for key in keys[np.isin(keys, hash_windows(words, width))].tolist():
                yield from ((item_id, 1.0, width) for item_id in dict.fromkeys(self.short[width][key]))
        windows = hash_windows(words, SEED)
        near = np.flatnonzero(self.filter[windows & np.uint64((1 << 20) - 1)])
        if not len(near) or not len(self.seeds):
            return
        first = np.searchsorted(self.seeds, windows[near], "left")
        last = np.searchsorted(self.seeds, windows[near], "right")
        at: dict[int, list[int]] = {}
        for place, low, high in zip(near.tolist(), first.tolist(), last.tolist()):
            for owner in set(self.owners[low:high].tolist()):
                at.setdefault(owner, []).append(place)
        for owner, places in at.items():
            item_id, item = self.items[owner]
            # Every match lies within runs of shared seeds; a mark between two runs keeps them apart.
            covered = np.unique((np.array(places)[:, None] + np.arange(SEED)).ravel())
            # No more of the item can be marked than the places whose word occurs there.
            if np.isin(item, words[covered]).sum() < coverage * len(item):
                continue
            gaps = np.flatnonzero(np.diff(covered) > 1) + 1
            part = np.insert(words[covered], gaps, np.arange(len(gaps), dtype=np.uint64) * np.uint64(2) + np.uint64(2**63))
            marked, longest = tile(part, item)
            if marked >= coverage * len(item):
                yield item_id, marked / len(item), longest


def find_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5, block_bytes: int = 64 << 20) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the benchmark item.

    ``coverage`` is the least share of the item's words in runs of four or more
    that the document shares, each word counted once.  Case and punctuation
    don't matter.  In scripts without spaces every character counts as a word.
    Items of fewer than four words must occur whole; those without words and
    null texts match nothing.
    The benchmark is broadcast in blocks of about ``block_bytes`` of text, each
    compared with all documents.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast(Benchmark([(r.item_id, r.text) for r in rows]))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                leaks = [(d, *leak) for d, t in zip(batch["doc_id"], batch["text"]) for leak in shared.value.leaks(t, coverage)]
                yield pd.DataFrame(leaks, columns=["doc_id", "item_id", "coverage", "longest"])

        found.append(documents.select("doc_id", "text").filter("doc_id is not null and text is not null").mapInPandas(search, FOUND))
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result
