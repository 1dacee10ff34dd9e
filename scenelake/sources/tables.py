"""Readers for the landing tables.

Each reader returns one row per real record: repeated deliveries, which the
landing tables promise to be exact copies of each other, are collapsed here so
that every operator downstream can assume once-only input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_KEY = ["raster_id", "channel", "level", "block_row", "block_col"]
BLOCK_COLUMNS = BLOCK_KEY + ["block_h", "block_w", "values"]
PROFILE_FIELDS = [
    "epsg", "width", "height", "channels", "dtype", "nodata",
    "x0", "y0", "dx", "dy", "block_size",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-discovery events, one row per ``listing_id``.

    Rows sharing a ``listing_id`` are identical copies, so keeping any one of
    them is exact.
    """
    return read_table(spark, tables_dir, "landing_files").dropDuplicates(["listing_id"])


def raster_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raster with a readable header: ``raster_id, profile``.

    A raster read more than once keeps the profile of its latest read; ties on
    ``read_at`` go to the greater profile so the choice is deterministic.
    """
    rows = read_table(spark, tables_dir, "raster_profiles").where(F.col("profile").isNotNull())
    latest = F.max(F.struct("read_at", "profile")).alias("latest")
    return rows.groupBy("raster_id").agg(latest).select(
        "raster_id", F.col("latest.profile").alias("profile")
    )


def header_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raster_id of raster_profiles with ``readable`` (any non-NULL profile)."""
    rows = read_table(spark, tables_dir, "raster_profiles")
    return rows.groupBy("raster_id").agg(
        (F.count("profile") > 0).alias("readable")
    )


def raw_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """scene_blocks exactly as stored, repeated deliveries included."""
    return read_table(spark, tables_dir, "scene_blocks")


def unique_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded blocks with repeated deliveries removed.

    Repeats of one block key are identical rows, so a row-level ``distinct`` is
    exact.  Blocks are dealt out by raster first; that one shuffle also serves
    the joins on ``raster_id`` that follow.
    """
    return raw_blocks(spark, tables_dir).select(*BLOCK_COLUMNS).repartition("raster_id").distinct()


def ground_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates to transform, one row per ``point_id`` (repeats are copies)."""
    return read_table(spark, tables_dir, "ground_points").dropDuplicates(["point_id"])


def band_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed product band dimension (16 rows)."""
    return read_table(spark, tables_dir, "band_specs")
