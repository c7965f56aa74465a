"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, data_dir)``, works on every document the stage
before has kept, and returns the columns of ``documents``; the last adds the
token ids.  Between stages the documents are written to the shared scratch
folder, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, decontamination, quality_rules, secrets, simhash
from tripyard.llm.common import prepare, read_texts, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the current quality policy accepts."""
    prepare(spark)
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare(spark)
    return simhash.drop_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark in ``data_dir``."""
    return decontamination.remove_contaminated(docs, read_texts(spark, data_dir, "benchmark"))


def redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    prepare(spark)
    return secrets.redact(docs)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with ``token_ids``, and whether these decode to the very text (``exact``); columns so named are replaced."""
    prepare(spark)
    docs = docs.drop("token_ids", "exact")
    path = bpe.vocabulary_path()
    encoded = docs.select("*", bpe.encode(F.col("text"), path).alias("token_ids"))
    return encoded.withColumn("exact", bpe.decode(F.col("token_ids"), path) == F.coalesce("text", F.lit("")))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("secret scan", redaction),
    ("token encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in turn, over all documents of ``data_dir``."""
    docs = read_texts(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
