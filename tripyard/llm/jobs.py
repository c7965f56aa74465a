"""Runnable text jobs: each applies one operator to a whole table of ``data_dir``.

Every job is a function ``(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, chat, decontamination, jaccard, language, licenses, pitman_yor, quality_rules, secrets, sharding, simhash
from .common import read_texts


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the current quality policy."""
    ledger = quality_rules.build_ledger(read_texts(spark, data_dir))
    policies = quality_rules.POLICIES
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(policies["base"])).alias("base_failed"),
        quality_rules.passes(policies[quality_rules.CURRENT]).alias("kept"),
        "failed_rules",
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of the benchmark, and the items concerned."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    found = decontamination.with_matches(docs, read_texts(spark, data_dir, "benchmark"), "found")
    items = F.array_sort(F.array_distinct(F.col("found.matches.item_id")))
    return found.select("doc_id", "found.*", items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    path = bpe.vocabulary_path()
    encoded = read_texts(spark, data_dir).select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), path).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(read_texts(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document by kind, with all their spans."""
    docs = read_texts(spark, data_dir)
    ledger = secrets.update_ledger(docs)
    found = secrets.with_findings(docs.select("doc_id", "text"), ledger, "found").select("doc_id", F.coalesce("found", F.array()).alias("found"))
    kinds = ["assign", "access", "hex"]
    spans = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of_kind = lambda *names: F.filter("found", lambda s: s["kind"].isin(*names))
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(spans(of_kind(*kinds)).cast("binary"), 256).alias("base_sha256"), spans(F.col("found")).alias("spans"),
    )


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sized = read_texts(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(sized, 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(docs, model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document: which, how complete, and where."""
    return read_texts(spark, data_dir).select("doc_id", licenses.notices(F.col("text")).alias("notices"))


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat turn with its repaired role and its share of the rendered conversation."""
    return chat.repair_chats(read_texts(spark, data_dir, "conversations"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learnt from four fifths of them."""
    docs = read_texts(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = pitman_yor.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of five-word shingles and the smallest doc_id among its similar documents."""
    return jaccard.similar_groups(read_texts(spark, data_dir))
