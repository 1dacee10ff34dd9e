"""Ready-to-run corpus jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.collocations import collocations
from scenelake.llm.contamination import covered_words, find_passages
from scenelake.llm.encoding import decode, encode
from scenelake.llm.licences import scan_licences
from scenelake.llm.line_chunks import remove_repeated_chunks
from scenelake.llm.near_duplicates import near_duplicates
from scenelake.llm.personal_data import PATTERNS, find_personal_data
from scenelake.llm.quality import judge
from scenelake.llm.repeated_text import remove_repeats
from scenelake.llm.shared_passages import remove_shared_passages
from scenelake.llm.training_order import encoded_shards
from scenelake.llm.whitening import whiten
from scenelake.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles; one of each group is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again, as digests.

    The vocabulary is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode(encode(documents, vocabulary).drop("text"), vocabulary)
    ids = F.col("token_ids")
    return decoded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    return judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in ten-word runs shared with which benchmark items."""
    documents, spans = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    named = spans.select("id", F.col("item").cast("string").alias("item")).groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = documents.join(covered_words(spans), "id", "left").join(named, "id", "left")
    items, n_hit = F.coalesce("items", F.array().cast("array<string>")), F.coalesce("n_covered", F.lit(0))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 100-byte string that also starts earlier in the documents."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    sizes = F.transform("removed", lambda span: span["high"] - span["low"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the multi-line chunks that occur earlier in the table."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "chunks_removed", "text")


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the licence statements in its text."""
    return scan_licences(read_table(spark, tables_dir, "documents")).select("doc_id", F.size("licences").alias("n_licences"), "licences")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("checked", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, PATTERNS), F.sha2(listed(F.col("checked")), 256).alias("base_sha256"),
        listed(F.concat("checked", "selected")).alias("spans"))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as shards of token sequences in a shuffled, resumable training order."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoded_shards(read_table(spark, tables_dir, "documents"), vocabulary, end_id=50256)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(read_table(spark, tables_dir, "documents"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every run of 50 words that an earlier document holds."""
    found = remove_shared_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["high"] - span["low"])
    return found.select(F.col("id").alias("doc_id"), "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four strongest components of the table, scaled to unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
