"""Groups of spelling variants: rare words that are one edit away from a common one.

The vocabulary is compiled into a minimal acceptor, an automaton that shares
equal endings.  Composed with a transducer that makes one edit, and with the
acceptor again, it accepts just the pairs of words that are one edit apart.

One edit leaves the first or the second half of a word as it is.  So the
vocabulary is dealt by halves: the words that share one form a small acceptor
whose initial state stands behind that half, and pairs are read off each such
state on its own.  Second halves are handled alike, with the words reversed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.batches import by_size, values
from lakeline.llm.components import kept

BATCH = 1 << 24  # bytes of text whose words are counted together


class Acceptor:
    """A minimal acyclic automaton of some words; equal endings are one state."""

    def __init__(self, words: Iterable[str]):
        """``words``: distinct and sorted."""
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]  # states that the last word passed and that may still change
        last = ""

        def close(depth: int) -> int:
            """Settle the states behind the last word's first ``depth`` letters."""
            while True:
                arcs, final = path[-1]
                key = (final, *arcs.items())
                if key not in known:
                    known[key] = len(self.arcs)
                    self.arcs.append(arcs)
                    self.final.append(final)
                if len(path) - 1 == depth:
                    return known[key]
                path.pop()
                path[-1][0][last[len(path) - 1]] = known[key]
                if len(path) - 1 == depth:
                    return -1

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            if len(path) - 1 > shared:
                close(shared)
            path += [({}, False) for _ in word[shared:]]
            path[-1] = (path[-1][0], True)
            last = word
        if len(path) > 1:
            close(0)
        self.initial = close(0)


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[str, str]]:
    """All pairs of accepted words that one replaced or left out character sets apart, once each.

    Before the edit both words take the same path, so one state stands for both.
    The edit is made where the words first differ.  After it, both sides read the
    same rest.  The pairs that an edit at a state gives are worked out once.
    """
    arcs, final = acceptor.arcs, acceptor.final

    def rests(one: int, other: int, unlike: str = "") -> Iterator[str]:
        """What both states accept, but for words that begin with ``unlike``."""
        open_ = [("", one, other)]
        while open_:
            read, one, other = open_.pop()
            if final[one] and final[other]:
                yield read
            shared = arcs[one].keys() & arcs[other].keys() - ({unlike} if not read else set())
            open_ += [(read + label, arcs[one][label], arcs[other][label]) for label in shared]

    @cache
    def edits(state: int) -> list[tuple[str, str]]:
        found = [(a + rest, b + rest) for (a, one), (b, other) in combinations(arcs[state].items(), 2) for rest in rests(one, other)]
        for label, behind in arcs[state].items():
            found += [(label + rest, rest) for rest in rests(behind, state, label)]
        return found

    open_ = [("", acceptor.initial)]
    while open_:
        read, state = open_.pop()
        for one, other in edits(state):
            yield read + one, read + other
        open_ += [(read + label, behind) for label, behind in arcs[state].items()]


def count_words(documents: DataFrame, letters: str = r"[a-zÀ-ÿ]", shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of words with at least ``shortest`` characters that occur ``least`` times.

    A word is a longest run of ``letters``, A-Z in lower case.
    """
    pattern = re.compile(f"{letters}{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", BATCH):
            found: Counter[str] = Counter()
            for text in values(batch, "text"):
                found.update(pattern.findall(text.lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for each pair of words one edit apart, in both directions.

    ``words`` has distinct, non-null values in ``word``.  The longer word of a pair
    has some length; words of this length and of one less meet by their first half
    and by their second one.
    """

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[str, str]] = []
        for (length, backwards, half), group in groupby(rows, itemgetter(0, 1, 2)):
            ends = [row[3] for row in group]
            if len(ends) > 1:
                for longer, shorter in one_edit_pairs(Acceptor(ends)):
                    longer, shorter = half + longer, half + shorter
                    if max(len(longer), len(shorter)) == length:
                        if backwards:
                            longer, shorter = longer[::-1], shorter[::-1]
                        # Pairs that share their first half as well are found there.
                        if not backwards or longer[: length // 2] != shorter[: length // 2]:
                            found += [(longer, shorter), (shorter, longer)]
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found)], ["word", "near"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found)], ["word", "near"])

    size = F.length("word")
    by_length = words.select("word", F.explode(F.array(size, size + 1)).alias("length"))
    halves = by_length.select("length", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"), "word").select(
        "length",
        "backwards",
        F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("word"),
        F.when(F.col("backwards"), F.expr("length - length div 2")).otherwise(F.expr("length div 2")).cast("int").alias("size"),
    )
    split = halves.select("length", "backwards", F.expr("left(word, size)").alias("half"), F.expr("substring(word, size + 1)").alias("end"))
    dealt = split.repartition("length", "backwards", "half").sortWithinPartitions("length", "backwards", "half", "end")
    return dealt.mapInArrow(enumerate_pairs, "word string, near string")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The common form of each word: ``word``, ``n``, ``form``, ``form_n``, ``n_near`` and ``root``.

    ``words`` has a row per ``word`` with its number of occurrences ``n``.  A word's
    form is the most frequent word one edit away (of equal ones the first in
    character order), if it occurs ``times`` as often; else null.  ``root`` is where
    following the forms ends, the word itself if it has none.
    """
    words = kept(words.select("word", "n"))
    counted = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    common = F.col("near_n") >= times * F.col("n")
    found = kept(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.when(common, F.col("near")).alias("form"),
            F.when(common, F.col("near_n")).alias("form_n"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )
    # Each pass doubles the steps that a root is away from its word.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        passed = kept(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = passed.select("word", "root")
        if passed.filter("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
