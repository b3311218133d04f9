"""Phrases whose words keep company more often than their parts do.

Nearly all phrases of a corpus are rare, and telling the corpus each of them by
its text would move several times the input.  So phrases of all lengths are
sifted first.  A hash gives each phrase one of about as many slots as there are
occurrences.  Every block of documents says how often it uses each slot, in about
two bytes an occurrence, and learns which slots are used often enough over all
blocks.  A frequent phrase always lies in such a slot, a rare one hardly ever.
The phrases left are then counted exactly, by their text, which travels sorted and
compressed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.batches import by_size, values
from lakeline.llm.components import kept
from lakeline.sources.lakehouse import shared_root

BLOCK = 1 << 23  # bytes of text in a block, about
BREAK = b"\xff"  # stands between pieces; no UTF-8 text has this byte
_PIECES = bytes(BREAK[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
BLOCK_BITS = 13  # of the number of a block in its task
PART_BITS = 22  # of a slot in its part; a part is counted in one go
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = "block long, lang string, n long, places binary, words binary"
_SLOTS = "part int, block long, slots binary"
_TEXTS = "part int, lang string, phrases binary, n binary"
_COUNTS = "lang string, phrase string, f long"


class _Numbers(dict):
    """Numbers words in the order they appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _compressed(data: bytes) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as out:
        out.write(data)
    return sink.getvalue().to_pybytes()


def _expanded(data: bytes) -> bytes:
    return pa.input_stream(pa.py_buffer(data), compression="zstd").read()


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, all their low bytes first, which compresses better."""
    return _compressed(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_expanded(data), "u1").reshape(4, -1).T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one language: its different words, and which of them stands at each place (0: a break)."""
    block = TaskContext.get().partitionId() << BLOCK_BITS
    for batch in batches:
        langs = batch.column("lang")
        alike = (batch.filter(pc.equal(langs, lang)) for lang in langs.unique())
        for part in by_size(alike, "text", BLOCK):
            words = BREAK.join(values(part, "text")).lower().translate(_PIECES).replace(BREAK, b" " + BREAK + b" ").split()
            numbers = _Numbers({BREAK: 0})
            places = np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
            if len(numbers) > 1:
                row = {"n": np.count_nonzero(places), "places": _packed(places), "words": _compressed(b" ".join(list(numbers)[1:]))}
                yield pa.RecordBatch.from_pylist([{"block": block, "lang": part.column("lang")[0].as_py()} | row])
                block += 1


def _phrases(row: dict, longest: int, parts: int, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, where the phrases of a block start and their slots; if given, only those in ``wanted`` slots."""
    places, seed = _unpacked(row["places"]), crc32(row["lang"].encode())
    codes = np.array([0, *(crc32(word, seed) for word in row["words"])], np.uint64) * _MIX
    starts = np.flatnonzero(places)
    places = np.append(places, np.zeros(longest, places.dtype))
    code = np.zeros(len(starts), np.uint64)
    for length in range(longest):
        last = places[starts + length]
        inside = last > 0
        starts, code = starts[inside], code[inside] * _MIX + codes[last[inside]]
        slots = (code >> np.uint64(16)) % np.uint64(parts << PART_BITS)
        if wanted is not None:
            found = wanted[np.minimum(np.searchsorted(wanted, slots), len(wanted) - 1)] == slots
            starts, code, slots = starts[found], code[found], slots[found]
        yield starts, slots


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            yield row | {"words": _expanded(row["words"]).split(b" ")}


def _sifted(blocks: DataFrame, least: int, longest: int, parts: int) -> DataFrame:
    """The slots of each block that all blocks together use ``least`` times."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            slots = np.sort(np.concatenate([slots for _, slots in _phrases(row, longest, parts)]))
            # Beyond ``least`` uses in one block, more of them tell nothing new.
            slots = np.concatenate([slots[:least], slots[least:][slots[least:] != slots[:-least]]])
            part, first = np.unique(slots >> np.uint64(PART_BITS), return_index=True)
            inner = (slots & np.uint64((1 << PART_BITS) - 1)).astype(np.int64)
            packed = [_packed(np.diff(own, prepend=0)) for own in np.split(inner, first[1:])]
            yield pa.RecordBatch.from_pydict({"part": pa.array(part.astype(np.int32)), "block": pa.array([row["block"]] * len(part), pa.int64()), "slots": packed})

    def frequent(part: pa.Table) -> pa.Table:
        slots = [np.cumsum(_unpacked(own), dtype=np.uint32) for own in part["slots"].to_pylist()]
        often = np.bincount(np.concatenate(slots), minlength=1 << PART_BITS) >= least
        left = [np.unique(own[often[own]]) for own in slots]
        return part.set_column(2, "slots", pa.array([_packed(np.diff(own, prepend=0)) if len(own) else None for own in left], pa.binary()))

    return blocks.mapInArrow(used, _SLOTS).groupBy("part").applyInArrow(frequent, _SLOTS).filter("slots is not null")


def frequent_phrases(documents: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in a language, and the languages' sizes.

    The first has ``lang``, ``phrase``, ``words`` (their number) and ``f``; the
    second ``lang`` and ``n``, the number of all its words.
    """
    spark = documents.sparkSession
    path = f"{shared_root(spark)}/phrases-{uuid.uuid4().hex}"
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_blocks, _BLOCKS).write.parquet(path)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    sizes = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    parts = 1 + ((blocks.agg(F.sum("n")).first()[0] or 0) * longest >> PART_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The phrases of each block in the slots left, with their text."""
        for row in _rows(batches):
            wanted = np.sort(np.concatenate([np.cumsum(_unpacked(x["slots"]), dtype=np.uint64) + np.uint64(x["part"] << PART_BITS) for x in row["wanted"]]))
            places, words = _unpacked(row["places"]).astype(np.int64), pa.array(row["words"], pa.binary()).cast(pa.string())
            numbers, phrases, found = np.zeros(len(places), np.int64), None, []
            for length, (starts, slots) in enumerate(_phrases(row, longest, parts, wanted)):
                # A phrase is the one that is a word shorter, by its number in the block, and its last word.
                pairs, first, numbers[starts], n = np.unique(numbers[starts] << 32 | places[starts + length], True, True, True)
                last = words.take(pa.array((pairs & 0xFFFFFFFF) - 1))
                phrases = pc.binary_join_element_wise(phrases.take(pa.array(pairs >> 32)), last, " ") if length else last
                found.append(pa.table({"part": (slots[first] >> np.uint64(PART_BITS)).astype(np.int32), "phrase": phrases, "n": n}))
            found = pa.concat_tables(found).sort_by([("part", "ascending"), ("phrase", "ascending")])
            part, first = np.unique(found["part"].to_numpy(), return_index=True)
            own = [found.slice(start, end - start) for start, end in zip(first, [*first[1:], len(found)])]
            texts = [_compressed("\n".join(x["phrase"].to_pylist()).encode()) for x in own]
            yield pa.RecordBatch.from_pydict({"part": part, "lang": [row["lang"]] * len(own), "phrases": texts, "n": [_packed(x["n"].to_numpy()) for x in own]})

    def add(part: pa.Table) -> pa.Table:
        """The sums of one part, which has all counts of its phrases."""
        sums = []
        for lang in part["lang"].unique():
            rows = part.filter(pc.equal(part["lang"], lang))
            phrases = pa.chunked_array([pa.array(_expanded(x).split(b"\n"), pa.binary()).cast(pa.string()) for x in rows["phrases"].to_pylist()])
            counts = pa.table({"phrase": phrases, "n": np.concatenate([_unpacked(x) for x in rows["n"].to_pylist()]).astype(np.int64)})
            counts = counts.group_by("phrase").aggregate([("n", "sum")])
            counts = counts.filter(pc.greater_equal(counts["n_sum"], least))
            sums.append(pa.table({"lang": pa.repeat(lang, len(counts)), "phrase": counts["phrase"], "f": counts["n_sum"]}))
        return pa.concat_tables(sums)

    wanted = _sifted(blocks, least, longest, parts).groupBy("block").agg(F.collect_list(F.struct("part", "slots")).alias("wanted"))
    counted = blocks.join(wanted, "block").mapInArrow(count, _TEXTS).groupBy("part").applyInArrow(add, _COUNTS)
    return kept(counted.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "f")), sizes


def _span(words, start, length):
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs, A-Z in lower case.  A phrase has 2 to ``longest`` words of one
    piece and occurs ``a >= least`` times.  Cut in two parts that occur ``l`` and
    ``r`` times, it scores 2,000,000 a / (l + r), rounded down; its weakest cut
    counts, the first of equal ones.  A phrase goes if a longer one that holds it
    occurs at least ``covered`` percent as often.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``: the first ``top`` per language by score,
    frequency and phrase.  A null language counts as ``und``, a null text as empty.
    """
    counts, sizes = frequent_phrases(documents, least, longest)
    phrases = counts.filter("words > 1").withColumn("list", F.split("phrase", " "))

    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _span(F.col("list"), at, size)),
        )
    )
    inside = phrases.filter("words > 2").select("lang", F.explode(spans).alias("phrase"), "f")
    covering = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    hidden = F.col("longer").cast("decimal(38,0)") * 100 >= F.col("f").cast("decimal(38,0)") * covered
    open_ = phrases.join(covering, ["lang", "phrase"], "left").filter(~F.coalesce(hidden, F.lit(False)))

    cuts = open_.select("lang", "phrase", "words", F.col("f").alias("a"), "list", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _span(F.col("list"), F.lit(1), F.col("cut"))).withColumn(
        "right", _span(F.col("list"), F.col("cut") + 1, F.col("words") - F.col("cut"))
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(18,0)) * cast(a as decimal(19,0)) div cast(cast(l as decimal(19,0)) + r as decimal(38,0))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("x"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "x.*").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
