"""Byte-pair encoding of whole texts to token ids, and back.

The words that a corpus uses most are encoded once and compiled, with their ids
as outputs, into a minimal acyclic transducer: an automaton in which words share
both beginnings and endings.  Workers memory-map it and read the ids of a
frequent word off its path; any other word is merged pair by pair, exactly.
"""

from __future__ import annotations

import json
import mmap
import re
import struct
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.batches import by_size, values
from lakeline.llm.token_counts import merge_pairs
from lakeline.llm.words import Memo, split_words

_PAIR = struct.Struct("<II")
_BYTES = [bytes([b]) for b in range(256)]


class Lexicon:
    """A minimal acyclic transducer from words to outputs, in one block of bytes.

    A state holds its number of arcs, where its final output lies, the arcs'
    labels in order, and for each arc its target and where its output lies.
    Outputs are emitted as early as the words below an arc agree on them, which
    makes equal endings equal states; those are stored once.
    """

    def __init__(self, entries: dict[bytes, bytes], unit: int = 4):
        """``entries``: outputs by word; ``unit``: bytes that an output can't be split within."""
        self._data, self._seen, self._outputs, self._unit = bytearray(), {}, {}, unit
        words = sorted(entries)
        self.longest = max(map(len, words), default=0)
        self.root = self._state(words, [entries[w] for w in words], 0)
        self.data = bytes(self._data)
        del self._data, self._seen, self._outputs
        self._map = None

    def __getstate__(self):
        return {"data": self.data, "root": self.root, "longest": self.longest, "_map": None}

    def _output(self, value: bytes) -> int:
        if value not in self._outputs:
            self._outputs[value] = len(self._data)
            self._data += struct.pack("<I", len(value)) + value
        return self._outputs[value]

    def _state(self, words: list[bytes], outputs: list[bytes], depth: int) -> int:
        final, start, arcs = None, 0, []
        if words and len(words[0]) == depth:
            final, start = outputs[0], 1
        while start < len(words):
            label, end = words[start][depth], start
            while end < len(words) and words[end][depth] == label:
                end += 1
            low, high, shared = min(outputs[start:end]), max(outputs[start:end]), 0
            while low[shared : shared + self._unit] and low[shared : shared + self._unit] == high[shared : shared + self._unit]:
                shared += self._unit
            target = self._state(words[start:end], [o[shared:] for o in outputs[start:end]], depth + 1)
            arcs.append((label, target, low[:shared]))
            start = end
        key = (final, tuple(arcs))
        if key not in self._seen:
            placed = [_PAIR.pack(target, self._output(out)) for _, target, out in arcs]
            ending = 0xFFFFFFFF if final is None else self._output(final)
            self._seen[key] = len(self._data)
            self._data += _PAIR.pack(len(arcs), ending) + bytes(a[0] for a in arcs) + b"".join(placed)
        return self._seen[key]

    def get(self, word: bytes) -> bytes | None:
        """The output of a word, or ``None`` if the lexicon lacks it."""
        if len(word) > self.longest:
            return None
        data = self._map = self._map or _mapped(self.data)
        find, pair = data.find, _PAIR.unpack_from
        state, out = self.root, []
        arcs, ending = pair(data, state)
        for label in word:
            labels = state + 8
            at = find(_BYTES[label], labels, labels + arcs)
            if at < 0:
                return None
            state, emitted = pair(data, labels + arcs + 8 * (at - labels))
            out.append(emitted)
            arcs, ending = pair(data, state)
        if ending == 0xFFFFFFFF:
            return None
        return b"".join([data[o + 4 : o + 4 + int.from_bytes(data[o : o + 4], "little")] for o in (*out, ending)])


def _mapped(data: bytes) -> mmap.mmap:
    """The bytes as a read-only memory map of a file that vanishes with the process."""
    with tempfile.TemporaryFile() as file:
        file.write(data)
        file.flush()
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    hidden = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(hidden)) for b in range(256)]


class WordIds(Memo):
    """The ids of normalised words, as little-endian 32-bit integers."""

    most = 1 << 18

    def __init__(self, model: dict):
        super().__init__()
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.ranks = {m if isinstance(m, str) else " ".join(m): i for i, m in enumerate(model["merges"])}
        self.letters = _byte_letters()
        self.lexicon: Lexicon | None = None

    def merge(self, word: str) -> bytes:
        """The ids of a word by merging its pairs, lowest rank first."""
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        if len(symbols) > 32:
            merge_pairs(symbols, self.ranks, " ")
        else:
            self._merge_few(symbols)
        return np.array([self.ids[s] for s in symbols if s is not None], "<u4").tobytes()

    def _merge_few(self, symbols: list[str]) -> None:
        """What ``merge_pairs`` does, sooner for a short list, by looking at all its ranks each time."""
        rank, none = self.ranks.get, len(self.ranks)
        found = [rank(f"{a} {b}", none) for a, b in zip(symbols, symbols[1:])]
        while found and (least := min(found)) < none:
            i = found.index(least)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del found[i]
            if i:
                found[i - 1] = rank(f"{symbols[i - 1]} {symbols[i]}", none)
            if i < len(found):
                found[i] = rank(f"{symbols[i]} {symbols[i + 1]}", none)

    def compute(self, key: str) -> bytes:
        found = self.lexicon.get(key.encode()) if self.lexicon else None
        return self.merge(key) if found is None else found


class TextEncoder(Memo):
    """Encodes texts with a lower-casing, word-end byte-pair vocabulary, given as a tokenizer file.

    No word spans white space, so the ids of each run between white space are
    remembered.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("this vocabulary needs other steps than NFC, lower case and word splitting")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.word_ids = WordIds(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.word_ids.ids | self.special).items()}

    def parts(self, text: str) -> Iterator[tuple[bool, str]]:
        """The text between special tokens, and these tokens, marked."""
        if not any(s in text for s in self.special):
            yield False, text
            return
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", text):
            yield part in self.special, part

    def runs(self, text: str) -> list[bytes]:
        """The normalised text between special tokens, split at white space."""
        # A final sigma is a matter of context, which this vocabulary's lower case ignores.
        return split_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def words(self, run: bytes) -> list[str]:
        text = run.decode()
        return [text] if run.isalpha() else self.pattern.findall(text)  # letters alone, of ASCII, are one word

    def compute(self, key: bytes) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, self.words(key)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for an empty or null one."""
        out = []
        for special, part in self.parts(text or ""):
            if special:
                out.append(struct.pack("<I", self.special[part]))
            else:
                out.extend(map(self.__getitem__, self.runs(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of these ids, joined by spaces, word ends included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def frequent_words(documents: DataFrame, encoder: Broadcast, size: int) -> list[str]:
    """The ``size`` most frequent words of up to 64 bytes over all texts, ties in word order."""

    def words(runs: Counter[bytes]) -> pa.RecordBatch:
        found: Counter[str] = Counter()
        for run, n in runs.items():
            for word in encoder.value.words(run):
                found[word] += n
        short = {w: n for w, n in found.items() if len(w.encode()) <= 64}
        return pa.RecordBatch.from_arrays([pa.array(list(short), pa.string()), pa.array(list(short.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: Counter[bytes] = Counter()
        for batch in by_size(batches, "text", 4 << 20):
            for text in values(batch, "text"):
                for special, part in encoder.value.parts(text.decode()):
                    if not special:
                        runs.update(encoder.value.runs(part))
            if len(runs) > 1 << 18:  # bounds the memory; the counts are summed below
                yield words(runs)
                runs.clear()
        yield words(runs)

    counted = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Collected in a task, so that the driver gets these words alone and not as many from every task.
    return counted.orderBy(F.desc("n"), "word").limit(size).agg(F.collect_list("word")).first()[0]


def compile_encoder(documents: DataFrame, vocabulary: str, lexicon_words: int = 30_000) -> Broadcast:
    """An encoder for the vocabulary file, with a lexicon of the corpus's most frequent words.

    Words are counted in all documents.  This settles only which words are quick
    to encode: words outside the lexicon are merged to the same ids.  The lexicon holds ``lexicon_words`` words, so what is broadcast stays a few
    megabytes, whatever the size of the corpus.
    """
    context = documents.sparkSession.sparkContext
    words = frequent_words(documents, context.broadcast(TextEncoder(vocabulary)), lexicon_words)
    encoder = TextEncoder(vocabulary)
    encoder.word_ids.lexicon = Lexicon({w.encode(): encoder.word_ids.merge(w) for w in words})
    return context.broadcast(encoder)


def encode_documents(documents: DataFrame, encoder: Broadcast, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) of each whole text.

    With ``decoded`` also the text that the ids decode to, from the same pass.
    One row per input row; null texts count as empty and have no ids.  Other
    columns are ignored.
    """
    names = ["doc_id", "n_tokens", "ids", "decoded"][: 3 + decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 4 << 20):
            ids = [encoder.value.encode(text.decode()) for text in values(batch, "text")]
            columns = [batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array([encoder.value.decode(i) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = documents.select("doc_id", "text")
    types = [rows.schema["doc_id"].dataType.simpleString(), "long", "binary", "string"]
    return rows.mapInArrow(encode, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def decode_documents(encoded: DataFrame, encoder: Broadcast) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(encoder.value.decode)

    return encoded.withColumn("decoded", decode("ids"))
