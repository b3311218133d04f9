"""Quality rules for web text: measures of each document, and lines that a host repeats.

Everything is a DataFrame expression.  Lines are compared by 64-bit hashes of
their normalised text, so long lines cost no more to count than short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = "\t\n\x0b\f\r "
_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5


def _words(text: Column) -> Column:
    """The words of a text, as an array."""
    trimmed = F.btrim(text, F.lit(_WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, _GAP)).otherwise(F.array().cast("array<string>"))


def _windows(hashes: Column) -> Column:
    """A hash of every five consecutive words, given the words' hashes."""
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))


def _covered(places: Column) -> Column:
    """How many words the windows starting at these ascending places cover."""
    gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def measure(documents: DataFrame, carried: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """Counts that tell prose from junk, one row per document, after the ``carried`` columns.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier one; and ``n_repeat_words``, words in any five-word sequence that
    the text holds twice or more.  A null text has none of these.
    """
    text = F.coalesce("text", F.lit(""))
    step = documents.select(
        *carried,
        _words(text).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(_WHITE))) > 0).alias("_lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    step = step.select(
        *carried,
        F.size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    step = step.withColumn("_windows", _windows(F.col("_hashes"))).drop("_hashes")
    # Most texts repeat nothing; only the others are sorted to find what they repeat.
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    step = step.withColumn(
        "_sorted",
        F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    ).drop("_windows")
    same = lambda i, j: F.get(F.col("_sorted"), i)["h"] == F.get(F.col("_sorted"), j)["h"]
    step = step.withColumn(
        "_places",
        F.sort_array(
            F.transform(
                F.filter("_sorted", lambda w, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))),
                lambda w: w["i"],
            )
        ),
    ).drop("_sorted")
    counts = {"n_repeat_words": F.coalesce(_covered(F.col("_places")), F.lit(0))}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # As a generated row the measures are computed once, even if a later filter uses them.
    row = F.struct(*[counts.get(c, F.col(c)).cast("long").alias(c) for c in names])
    return step.select(*carried, F.inline(F.array(row)))


def _keys() -> list[Column]:
    """Hashes that name a row's host and its text; null hosts are one host."""
    return [F.xxhash64("source").alias("host"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")]


def _host_texts(documents: DataFrame) -> DataFrame:
    """Each different text of a host: its smallest ``doc_id``, and the forms and number of words of every line.

    A line has an even hash, case and outer white space aside.  One with digits
    has also an odd hash that is equal for all digits.  Lines without a letter
    have neither: they are rulers, brackets or figures, not notices.
    """
    lines = F.transform(F.split(F.lower(F.coalesce("text", F.lit(""))), "\n"), lambda line: F.btrim(line, F.lit(_WHITE)))
    exact = lambda line: F.xxhash64(line).bitwiseAND(F.lit(-2))
    alike = lambda line: F.xxhash64(F.regexp_replace(line, "[0-9]", "0")).bitwiseOR(F.lit(1))
    forms = lambda line: F.when(~line.rlike(r"\p{L}"), F.array().cast("array<long>")).when(line.rlike("[0-9]"), F.array(exact(line), alike(line))).otherwise(F.array(exact(line)))
    hashed = F.transform(lines, lambda line: F.struct(forms(line).alias("forms"), F.size(F.split(line, _GAP)).alias("words")))
    rows = documents.select("doc_id", *_keys(), hashed.alias("lines"))
    return rows.groupBy("host", "text_id").agg(F.first("lines").alias("lines"), F.min("doc_id").alias("doc_id"))


def boilerplate_lines(documents: DataFrame, least: int = 5, least_alike: int = 21, short: int = 4) -> DataFrame:
    """``host`` and ``line`` hashes of lines that many different texts of one host hold.

    That is as many as the square root of half the host's texts, ``least`` at least.
    Chance repeats of an ordinary line grow with the host and would pass a fixed
    limit at some size, while a notice on one page in a hundred would fail a
    limit in proportion on most hosts.  Lines of fewer than ``short`` words, which
    repeat by chance soonest, need twice as many texts.  Lines that differ in their
    digits count as one where ``least_alike`` texts hold them.
    ``first_text`` is the text with the line that has the smallest ``doc_id``.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")
    sizes = documents.select(*_keys()).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    named = F.flatten(F.transform("lines", lambda x: F.transform(x["forms"], lambda form: F.struct(form.alias("line"), (x["words"] < short).alias("short")))))
    limit = F.greatest(F.when(F.col("line") % 2 == 0, least).otherwise(least_alike), F.sqrt(F.col("texts") / 2)) * F.when(F.col("short"), 2).otherwise(1)
    return (
        _host_texts(documents)
        .select("host", order.alias("text"), F.inline(F.array_distinct(named)))
        .groupBy("host", "line", "short")
        .agg(F.count(F.lit(1)).alias("n"), F.min("text")["text_id"].alias("first_text"))
        .filter(F.col("n") >= least)
        .join(sizes, "host")
        .filter(F.col("n") >= limit)
        .select("host", "line", "first_text")
    )


def _judged(documents: DataFrame, carried: Column, min_words: int, max_repeated: int) -> DataFrame:
    """``carried``, the measures and verdicts of each row, and ``gone``, the places of its boilerplate lines."""
    lines = _host_texts(documents).select("host", "text_id", F.posexplode("lines").alias("place", "x"))
    lines = lines.select("host", "text_id", F.struct("place", "x.words").alias("at"), F.explode("x.forms").alias("line"))
    removed = (
        lines.join(boilerplate_lines(documents), ["host", "line"])
        .filter("text_id != first_text")
        .groupBy("host", "text_id")
        .agg(F.collect_set("at").alias("at"))
        .select("host", "text_id", F.aggregate("at.words", F.lit(0), lambda total, n: total + n).alias("n_boilerplate_words"), F.col("at.place").alias("gone"))
    )
    rows = documents.select(carried.alias("carried"), "text", *_keys())
    judged = measure(rows, ("carried", "host", "text_id")).join(removed, ["host", "text_id"], "left").drop("host", "text_id")
    judged = judged.withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)).cast("long"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    depleted = (F.col("n_boilerplate_words") > 0) & (F.col("n_words") - F.col("n_boilerplate_words") < min_words)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)


def judge_documents(documents: DataFrame, min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """The measures of each document and whether it is kept.

    ``base_failed`` marks documents with fewer than ``min_words`` words or more
    than ``max_repeated`` percent of them repeated.  Of the others, one is
    rejected if fewer than ``min_words`` words are left once its host's
    boilerplate lines are removed; the first text with such a line keeps it, so
    no text disappears altogether.  Equal texts of one host get equal verdicts,
    whatever their ``doc_id``.  Null hosts count as one host.
    """
    return _judged(documents, F.col("doc_id"), min_words, max_repeated).withColumnRenamed("carried", "doc_id").drop("gone")


def clean_documents(documents: DataFrame, min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, each ``text`` without its host's boilerplate lines.

    All columns stay.  The first text with a boilerplate line keeps that line.
    """
    # The verdict is found on hashes; each row is then met once by what was found for its text.
    kept = _judged(documents, F.struct(*_keys()), min_words, max_repeated).filter("kept").select("carried.*", "gone")
    rows = documents.select(F.struct("*").alias("row"), *_keys()).join(kept.dropDuplicates(["host", "text_id"]), ["host", "text_id"])
    # As a generated column the lines are split once, not once for each line taken from them.
    split = rows.select("row", "gone", F.explode(F.array(F.split("row.text", "\n"))).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return split.select(F.col("row").withField("text", text).alias("row")).select("row.*")
