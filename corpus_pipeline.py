"""From raw documents to token ids: the corpus pipeline.

Each stage reads what the stage before kept, as Parquet, and applies one
operator of ``lakeline.llm``: reject poor text, keep one of each group of near
duplicates, drop documents that hold benchmark items, redact credentials, and
encode what is left.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import bpe, credentials, decontamination, near_duplicates, quality
from lakeline.sources.lakehouse import shared_root


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines their hosts repeat."""
    return quality.clean_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's ``benchmark`` table."""
    # Texts are named by their hash, as rows may share a doc_id or have none.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontamination.find_leaks(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def without_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return credentials.redact(docs, credentials.train_finder(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(docs, bpe.compile_encoder(docs, vocabulary))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("credentials", without_credentials),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's rows."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
