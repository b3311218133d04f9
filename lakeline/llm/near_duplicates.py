"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents that agree in one of 32 bands of their signature are candidates.
Their signatures are compared batch by batch, and a pair is dropped as soon as
its matches leave the wanted similarity less probable than a chosen miss rate.
Whole shingle sets decide about the survivors.

Large buckets are not expanded into all their pairs.  Their members are compared
with picked ones, and only members that this leaves in different components are
compared with each other: as rows where a bucket has few of them, else inside
tasks, block by block, so that only links leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.components import connected_components, kept
from lakeline.llm.words import hash_windows, hash_words, scramble

HASHES, ROWS = 128, 4
BATCH = 32
CROWDED = 16  # members apart from a bucket's main component, above which its pairs are compared inside tasks
BLOCK = 1 << 18  # shingles that a block of members holds, about
_FACTORS = scramble(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None, width: int = 4) -> np.ndarray:
    """Distinct hashes of ``width`` consecutive words, A-Z in lower case, ascending.

    A text with fewer words has one shingle, the whole of it; one without words has none.
    """
    words = text.encode().lower().split() if text else []
    return np.unique(hash_windows(hash_words(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def signature(found: np.ndarray) -> bytes:
    """The least value of each of 128 hash functions over a set of shingles."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(found), 512):
        values = found[start : start + 512, None] * _FACTORS
        least = np.minimum(least, (values ^ (values >> np.uint64(29))).min(axis=0))
    return (least >> np.uint64(16)).astype("<u4").tobytes()


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of batches compared, the matches below which a pair is dropped.

    With a uniform prior, m matches of n leave the probability that a binomial
    variable of n + 1 trials at ``similarity`` is at most m that a pair is this
    similar; it is dropped when that is below ``miss``.
    """
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def describe(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``signature`` of whole texts."""

    @F.pandas_udf("n_shingles long, set_id binary, signature binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = texts.map(shingles)
        return pd.DataFrame(
            {
                "n_shingles": sets.map(len),
                "set_id": sets.map(lambda s: xxhash.xxh3_128_digest(s.tobytes())),
                "signature": sets.map(signature),
            }
        )

    return documents.select("doc_id", sketch(F.coalesce("text", F.lit(""))).alias("x")).select("doc_id", "x.*")


def _signatures(column: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u4").reshape(-1, HASHES)


def survivors(left: np.ndarray, right: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Positions of the pairs that no batch of their signatures rules out; ``left`` may be a single row."""
    left = np.broadcast_to(left, right.shape)
    alive, matches = np.arange(len(right)), np.zeros(len(right), int)
    for batch, bound in enumerate(bounds):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        going = matches >= bound
        alive, matches = alive[going], matches[going]
    return alive


def _promising(pairs: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Pairs whose sizes and signatures leave the similarity possible."""
    bounds = least_matches(similarity, miss)

    @F.pandas_udf("boolean")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(np.isin(np.arange(len(left)), survivors(_signatures(left), _signatures(right), bounds)))

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"s_{name}"))
    sized = pairs.join(side("b"), "b").join(side("a"), "a")
    sized = sized.filter(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
    return sized.filter(compare("s_a", "s_b")).select("a", "b")


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Pairs whose whole shingle sets are at least ``percent`` similar."""
    pairs = kept(pairs)
    wanted = kept(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    # A short list of ids spares a shuffle of all texts; a longer one is joined by shuffling.
    ids = F.broadcast(wanted) if wanted.count() <= broadcast_rows else wanted
    texts = kept(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out, last, a = [], None, None
        for x, y in zip(left, right):
            if x != last:
                last, a = x, shingles(x)
            b = shingles(y)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"t_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").filter(similar("t_a", "t_b")).select("a", "b")


def _mixed(members: DataFrame, components: DataFrame | None, turn: int) -> DataFrame:
    """Members of buckets that hold several components, with a member picked as ``center``.

    Every turn and band picks another, so that a group of copies is compared
    with several of its members rather than with one odd one.
    """
    named = members.withColumn("component", F.col("doc_id"))
    if components is not None:
        named = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        named = named.withColumn("component", F.coalesce("component", "doc_id"))
    pick = F.min_by(F.struct(F.col("doc_id").alias("center"), F.col("component").alias("main")), F.xxhash64("doc_id", F.col("bucket") % 4, F.lit(turn)))
    picked = named.groupBy("bucket").agg(pick.alias("x"), F.min("component").alias("low"), F.max("component").alias("high"))
    return kept(named.join(picked.filter("low < high").select("bucket", "x.*"), "bucket"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _apart(mixed: DataFrame) -> DataFrame:
    """All pairs of one bucket in different components.

    The picked member's component is usually most of the bucket, so the others
    are joined with it and with each other only.
    """
    others = mixed.filter("component != main").select("bucket", F.col("doc_id").alias("b"), F.col("component").alias("component_b"))
    inner = mixed.filter("component = main").select("bucket", F.col("doc_id").alias("a"))
    outer = others.select("bucket", F.col("b").alias("a"), F.col("component_b").alias("component_a"))
    across = others.join(inner, "bucket").select("a", "b")
    among = others.join(outer, "bucket").filter("component_a < component_b").select("a", "b")
    return _ordered(across.unionAll(among))


def spanning_links(members: pd.DataFrame, percent: int, bounds: list[int]) -> pd.DataFrame:
    """Links that join the components of ``members`` as all their links would.

    Only members in different components are compared, first by signature, then
    by whole sets: the shingles of one are marked, and the marks in every other
    set counted at once.
    """
    members = members[members["n_shingles"] > 0]
    if len(members) < 2:
        return pd.DataFrame({"a": [], "b": []})
    ids, sizes = members["doc_id"].to_numpy(), members["n_shingles"].to_numpy()
    signatures = _signatures(members["signature"])
    _, places = np.unique(np.frombuffer(b"".join(members["shingles"]), np.uint64), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    marks = np.zeros(places.max() + 1, np.int32)
    names, component = np.unique(members["component"].to_numpy(), return_inverse=True)
    outside = component != np.bincount(component, minlength=len(names)).argmax()
    found = []
    for i in np.flatnonzero(outside):
        # Members outside the main component were compared with those before them.
        later = ~outside
        later[i + 1 :] = True
        others = np.flatnonzero(later & (component != component[i]))
        near = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        others = others[near]
        others = others[survivors(signatures[i], signatures[others], bounds)]
        if not len(others):
            continue
        own = places[starts[i] : ends[i]]
        marks[own] = 1
        both = np.add.reduceat(marks[places], starts)[others]
        marks[own] = 0
        for j in others[100 * both >= percent * (sizes[i] + sizes[others] - both)]:
            if component[j] != component[i]:
                found.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    return pd.DataFrame(found, columns=["a", "b"])


def _in_blocks(mixed: DataFrame, documents: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links between the components of each bucket, found inside tasks.

    A bucket is cut into blocks of bounded size, and every two blocks meet in one task.
    """

    @F.pandas_udf("n_shingles long, signature binary, shingles binary")
    def whole(texts: pd.Series) -> pd.DataFrame:
        found = texts.map(shingles)
        return pd.DataFrame({"n_shingles": found.map(len), "signature": found.map(signature), "shingles": found.map(np.ndarray.tobytes)})

    bounds = least_matches(percent / 100, miss)
    wanted = mixed.select("doc_id").distinct()
    texts = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").distinct()
    members = kept(texts.select("doc_id", whole("text").alias("x")).select("doc_id", "x.*"))
    sized = mixed.select("bucket", "doc_id", "component").join(members.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("bucket").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"), F.col("other")
    met = mixed.select("bucket", "doc_id", "component").join(blocks, "bucket").withColumn("own", own)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("blocks = 1 or own != other")
    met = met.select("bucket", "doc_id", "component", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return met.join(members, "doc_id").groupBy("bucket", "low", "high").applyInPandas(
        lambda block: spanning_links(block, percent, bounds), f"a {kind}, b {kind}"
    )


def _links(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], compare_crowded: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect whatever any links within the buckets connect.

    Members are first compared with two picked ones of their bucket only; those
    found alike need no more comparison.  What is still apart is compared pair
    by pair: ``confirm`` takes the pairs, ``compare_crowded`` the members of
    buckets that would make many, as when a common passage fills them.
    """
    links, components = None, None
    for turn in range(3):
        mixed = _mixed(members, components, turn)
        sizes = mixed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("component") != F.col("main")).alias("apart"))
        rows, pairs = sizes.agg(F.sum("n"), F.sum(F.col("n").cast("double") * F.col("apart"))).first()
        few = not rows or pairs <= 4 * rows
        if few or turn == 2:
            crowded = sizes.filter(F.col("apart") > CROWDED).select("bucket")
            found = confirm(_apart(mixed if few else mixed.join(crowded, "bucket", "left_anti")))
            if not few:
                found = found.unionAll(compare_crowded(mixed.join(crowded, "bucket", "left_semi")))
            return found if links is None else links.unionAll(found)
        found = kept(confirm(_ordered(mixed.filter("component != main").select(F.col("center").alias("a"), F.col("doc_id").alias("b")))))
        links = found if links is None else links.unionAll(found)
        components = connected_components(links)


def near_duplicates(documents: DataFrame, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Documents are linked when their sets of four-word shingles are at least
    ``percent`` similar; ``component_id`` is the smallest ``doc_id`` reachable
    over links, and that document is ``kept``.  Texts without words are linked
    with nothing.  At 80 percent the search misses a pair with probability 1e-6 at most.
    Rows with a null ``doc_id`` stand alone; other columns are ignored.
    """
    described = kept(describe(documents))
    known = described.filter("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one from here on.
    groups = known.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    sets = kept(
        known.join(groups.select(F.col("first").alias("doc_id"), F.col("set_id")), ["doc_id", "set_id"], "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "n_shingles", "signature")
    )
    width = 4 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", width * i + 1, width)) for i in range(HASHES // ROWS)])
    banded = sets.select("doc_id", F.explode(bands).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = kept(banded.join(buckets, "bucket"))
    components = connected_components(
        _links(
            members,
            lambda pairs: _confirmed(_promising(pairs, sets, percent / 100, miss), documents, percent),
            lambda mixed: _in_blocks(mixed, documents, percent, miss),
        )
    )

    joined = groups.join(components, F.col("first") == F.col("node"), "left").select("set_id", F.coalesce("component", "first").alias("component_id"))
    result = described.join(joined, "set_id", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_first(documents: DataFrame, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """One whole row of each group of near duplicates, that with the smallest ``doc_id``; all columns stay.

    Texts are grouped by what they say, so rows may share a ``doc_id`` or have
    none.  Rows with equal texts are one document.  Texts without words are one
    only if their ``doc_id`` is equal too.
    """
    text = F.coalesce("text", F.lit(""))
    worded = F.length(F.btrim(text, F.lit("\t\n\x0b\f\r "))) > 0
    key = F.when(worded, F.xxhash64(text)).otherwise(F.xxhash64(text, "doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = near_duplicates(documents.select(key.alias("doc_id"), "text"), percent, miss)
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    texts = documents.select(key.alias("key"), order.alias("order")).groupBy("key").agg(F.min("order").alias("order"))
    first = texts.join(groups, "key").groupBy("component_id").agg(F.min(F.struct("order", "key"))["key"].alias("key"))
    rows = documents.select(key.alias("key"), order.alias("order"), F.struct("*").alias("row"))
    return rows.join(first, "key", "left_semi").groupBy("key").agg(F.min_by("row", "order").alias("row")).select("row.*")
