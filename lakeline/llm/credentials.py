"""Credentials in text: known notations by pattern, unknown ones by their format.

The values that known notations reveal serve as labelled credentials.  Their
prefix tree is merged, state by compatible state, into a probabilistic
automaton of credential formats; another is learned from ordinary long tokens.
Every token of a text is scored by how much likelier the first makes it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.components import kept
from lakeline.llm.words import Memo

KINDS = ("assign", "access", "hex", "format")
_KEYWORDS = ("pass", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
_SHAPE = str.maketrans(
    {c: s for s, letters in {"0": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}.items() for c in letters}
)

_REPEATED = re.compile(r"(.)\1+")

Span = tuple[int, int, int]  # start, kind, end


def known_spans(text: str) -> list[Span]:
    """Spans of the known notations in a text, by start and kind."""
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from examples.

    States of the examples' prefix tree are merged with the first earlier state
    whose endings and transitions have the same frequencies, as far as the
    Hoeffding bound at confidence ``alpha`` can tell, down to all successors.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.next: list[dict[str, int]] = [{}]
        self.passed, self.ended = [0], [0]
        for example in examples:
            state = 0
            for c in example.translate(_SHAPE):
                self.passed[state] += 1
                state = self.next[state].setdefault(c, len(self.next))
                if state == len(self.next):
                    self.next.append({})
                    self.passed.append(0)
                    self.ended.append(0)
            self.passed[state] += 1
            self.ended[state] += 1
        self.counts = [{c: self.passed[t] for c, t in arcs.items()} for arcs in self.next]
        self._merge()
        self.costs = [
            {c: math.log((n + 0.1) / (total + 1)) for c, n in arcs.items()} | {"": math.log((end + 0.1) / (total + 1))}
            for arcs, total, end in zip(self.counts, self.passed, self.ended)
        ]

    def _merge(self) -> None:
        kept, frontier = [0], [(0, c) for c in sorted(self.next[0])]
        while frontier:
            parent, c = frontier.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            match = next((k for k in kept if self._alike(k, state)), None)
            if match is None:
                kept.append(state)
                frontier += [(state, d) for d in sorted(self.next[state])]
            else:
                self.next[parent][c] = match
                added = self._fold(match, state, set(kept))
                frontier += added

    def _differ(self, n: int, of_n: int, m: int, of_m: int) -> bool:
        return abs(n / of_n - m / of_m) > self.bound * (of_n**-0.5 + of_m**-0.5)

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if self._differ(self.ended[a], self.passed[a], self.ended[b], self.passed[b]):
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                if self._differ(self.counts[a].get(c, 0), self.passed[a], self.counts[b].get(c, 0), self.passed[b]):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, tree: int, kept: set[int]) -> list[tuple[int, str]]:
        """Add a subtree's counts to a state and its successors; return new arcs of kept states."""
        added, pairs = [], [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.passed[into] += self.passed[tree]
            self.ended[into] += self.ended[tree]
            for c, target in self.next[tree].items():
                self.counts[into][c] = self.counts[into].get(c, 0) + self.counts[tree][c]
                if c in self.next[into]:
                    pairs.append((self.next[into][c], target))
                else:
                    self.next[into][c] = target
                    if into in kept:
                        added.append((into, c))
        return added

    def log_likelihood(self, shape: str) -> float:
        """Natural logarithm of the probability of a string of character classes."""
        state, total = 0, 0.0
        for i, c in enumerate(shape):
            costs = self.costs[state]
            if c not in costs:
                return total - 5.0 * (len(shape) - i)
            total += costs[c]
            state = self.next[state][c]
        return total + self.costs[state][""]


class CredentialFinder(Memo):
    """Finds the spans of credentials; as a mapping, tells whether a token has a credential's format."""

    def __init__(self, credentials: list[str], ordinary: list[str], margin: float = 0.5):
        super().__init__()
        self.margin = margin
        self.formats = FormatAutomaton(credentials) if credentials else None
        self.ordinary = FormatAutomaton(ordinary)

    def compute(self, key: str) -> bool:
        shape = key.translate(_SHAPE)
        gain = self.formats.log_likelihood(shape) - self.ordinary.log_likelihood(shape)
        return gain > self.margin * len(shape)

    def find(self, text: str | None) -> list[Span]:
        """All spans of a whole text; a known one hides what its format adds within it."""
        spans = known_spans(text or "")
        if self.formats:
            found = [(m.start(), 3, m.end()) for m in _CANDIDATE.finditer(text or "") if self[m[0]]]
            spans = sorted(spans + [f for f in found if not any(s < f[2] and f[0] < e for s, _, e in spans)]) if found else spans
        return spans


def _examples(text: str) -> tuple[list[str], list[str]]:
    """Credential values and other long tokens of a text."""
    spans = known_spans(text)
    values = [m[2] for m in _ASSIGN.finditer(text) if len(m[2]) >= 12] if any(kind == 0 for _, kind, _ in spans) else []
    values += [text[s:e] for s, kind, e in spans if kind]
    ordinary = [m[0] for m in _CANDIDATE.finditer(text) if not any(s < m.end() and m.start() < e for s, _, e in spans)]
    return values, ordinary


class SmallestHashes:
    """The ``most`` different tokens with the smallest hashes of all that were added."""

    def __init__(self, most: int):
        self.most, self.bound = most, 1 << 63
        self.places: dict[str, int] = {}

    def add(self, tokens: list[str]) -> None:
        for token in tokens:
            place = xxhash.xxh3_64_intdigest(token) >> 1
            if place < self.bound:
                self.places[token] = place
        if len(self.places) > 2 * self.most:
            self.cut()

    def cut(self) -> list[tuple[str, int]]:
        """Drop what is not among the smallest; return the rest."""
        smallest = sorted(self.places.items(), key=lambda x: x[1])[: self.most]
        if len(smallest) == self.most:
            self.bound = smallest[-1][1] + 1
        self.places = dict(smallest)
        return smallest


class EachNotation:
    """Up to ``each`` tokens of every notation, so that rare ones such as addresses are not drowned by words.

    A notation is the order in which letters, digits and signs follow each other.
    Tokens are dealt to ``each`` slots of their notation by hash, and the smallest hash
    takes the slot.  Of all slots, the ``most`` with the smallest hashes are kept.
    """

    def __init__(self, most: int, each: int = 16):
        self.most, self.each, self.bound = most, each, 1 << 63
        self.slots: dict[str, tuple[int, int, str]] = {}

    def add(self, tokens: list[str]) -> None:
        for token in tokens:
            place = xxhash.xxh3_64_intdigest(token) >> 1
            notation = _REPEATED.sub(r"\1", token.translate(_SHAPE).replace("z", "a"))
            slot = f"{notation} {place % self.each}"
            held = self.slots.get(slot)
            order = held[0] if held else xxhash.xxh3_64_intdigest(slot) >> 1
            if order < self.bound and (held is None or place < held[1]):
                self.slots[slot] = order, place, token
        if len(self.slots) > 2 * self.most:
            self.cut()

    def cut(self) -> list[tuple[str, int, int, str]]:
        """Drop the slots that are not among the smallest; return the rest."""
        smallest = sorted(self.slots.items(), key=lambda x: x[1])[: self.most]
        if len(smallest) == self.most:
            self.bound = smallest[-1][1][0] + 1
        self.slots = dict(smallest)
        return [(slot, *held) for slot, held in smallest]


def train_finder(documents: DataFrame, examples: int = 500, longest: int = 256) -> CredentialFinder:
    """Infer both automata from the tokens of all documents.

    Of the different labelled credentials, and of the ordinary tokens, those
    with the ``examples`` smallest hashes are used, wherever they stand, and as many
    ordinary ones again that cover all notations; tokens of more than ``longest``
    characters are left out.  If no document has a labelled credential, only
    known notations are found.
    """

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labelled, ordinary, notations = SmallestHashes(examples), SmallestHashes(examples), EachNotation(examples)
        for batch in batches:
            for text in batch["text"]:
                for some, tokens in zip((labelled, ordinary), _examples(text)):
                    some.add([t for t in tokens if len(t) <= longest])
                    if some is ordinary:
                        notations.add([t for t in tokens if len(t) <= longest])
        rows = [(kind, token, place, place, token) for kind, some in enumerate((labelled, ordinary)) for token, place in some.cut()]
        rows += [(2, *row) for row in notations.cut()]
        yield pd.DataFrame(rows, columns=["kind", "slot", "slot_place", "place", "token"])

    schema = "kind int, slot string, slot_place long, place long, token string"
    found = kept(documents.select("text").filter("text is not null").mapInPandas(sample, schema))

    def take(kind: int) -> list[str]:
        slots = found.filter(F.col("kind") == kind).groupBy("slot_place", "slot").agg(F.min_by("token", F.struct("place", "token")).alias("token"))
        return sorted(r.token for r in slots.orderBy("slot_place", "slot").limit(examples).collect())

    return CredentialFinder(take(0), sorted({*take(1), *take(2)}))


def find_credentials(documents: DataFrame, finder: CredentialFinder) -> DataFrame:
    """``doc_id`` and ``spans`` of each whole text, as structs of kind, start and end.

    Spans count characters, end exclusive, ordered by start and then by kind.
    One row per input row; null texts have no spans.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(finder)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in shared.value.find(t)])

    return documents.select("doc_id", find(F.coalesce("text", F.lit(""))).alias("spans"))


def redact(documents: DataFrame, finder: CredentialFinder, mark: str = "[credential]") -> DataFrame:
    """The documents with every credential in ``text`` replaced by ``mark``; all columns stay."""
    shared = documents.sparkSession.sparkContext.broadcast(finder)

    def clean(text: str | None) -> str | None:
        spans = shared.value.find(text)
        if not spans:
            return text
        out, at = [], 0
        for start, _, end in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return documents.withColumn("text", replace("text"))
