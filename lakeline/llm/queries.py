"""Corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``.

They read ``documents``, ``labels``, ``benchmark`` or ``pages``, run one operator
with production parameters over the whole table, and report per row what it
found; texts and ids are reported as SHA-256 digests, so results stay small.
Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import (
    bpe,
    credentials,
    decontamination,
    html_text,
    near_duplicates,
    phrases,
    quality,
    repeated_lines,
    repeated_passages,
    sharding,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    documents = _table(spark, folder, "documents")
    encoder = bpe.compile_encoder(documents, _vocabulary("word_bpe_49k.json"))
    decoded = bpe.encode_documents(documents, encoder, decoded=True)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates each document belongs to, and whether it is the one kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, counted by notation."""
    documents = _table(spark, folder, "documents")
    found = credentials.find_credentials(documents, credentials.train_finder(documents))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in a reproducible shuffle over 40 shards."""
    sharded = sharding.shard_documents(_table(spark, folder, "documents"), shards=40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that an earlier document holds in a passage of 50 or more."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    model = html_text.train_field(html_text.labelled_pages(500))
    return html_text.extract_text(_table(spark, folder, "pages"), model).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the held-out quarter's labels."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, folder, "labels").filter(~held_out)
    scored = toxicity.score_documents(documents, toxicity.train_classifier(documents, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an earlier document holds."""
    cleaned = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
