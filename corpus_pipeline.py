"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns the documents it keeps; the last adds their token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.contamination import find_passages
from scenelake.llm.encoding import encode
from scenelake.llm.line_chunks import remove_repeated_chunks
from scenelake.llm.near_duplicates import near_duplicates
from scenelake.llm.quality import judge
from scenelake.llm.tables import stored
from scenelake.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return judge(docs).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds; drop documents left without words, as copies are."""
    cut = remove_repeated_chunks(docs).where(r"chunks_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates."""
    others = near_duplicates(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a run of ten words with a benchmark item."""
    _, spans = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(spans.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids, of the vocabulary in the folder ``TOKENIZER_DIR``."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages, each written before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
