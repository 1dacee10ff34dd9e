"""What may move between tasks: blocks and small rows, but no single sample where blocks do."""

import re

import pytest
from pyspark.sql import functions as F
from rasters import BLOCKS, cut, make_headers
from scenelake.operators import geometry
from scenelake.operators.blocks import pixel_view, retile


@pytest.fixture
def tables(spark):
    """Rasters with names, and their blocks; without broadcasts, as if they were many."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    profile = (32631, 6, 6, 1, "uint16", 0.0, 600000.0, 5000000.0, 60.0, -60.0, 4)
    rasters = make_headers(spark, {band: profile for band in ("B02", "B03", "B04")}).select(
        "raster_id", "profile", F.lit("T31UEQ").alias("tile"), F.lit("2023-01-01").cast("timestamp_ntz").alias("timestamp"), F.col("raster_id").alias("band"), F.lit("60m").alias("resolution"))
    blocks = spark.createDataFrame([row for band in ("B02", "B03", "B04") for row in cut(band, [[7] * 6] * 6, 4)], BLOCKS)
    yield rasters, blocks
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def _inputs(df, kind):
    """Input columns of each step of a kind in a plan."""
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in re.findall(rf"\(\d+\) {kind}\b.*\nInput \[\d+\]: \[(.*)\]", _plan(df))]


@pytest.mark.parametrize("made", [
    lambda rasters, blocks: geometry.pixel_coordinates(pixel_view(blocks, rasters, ["profile"])),
    
])
def test_samples_are_not_sorted(tables, made):
    sorted_rows = _inputs(made(*tables), "Sort")
    assert sorted_rows and not any("dn" in columns for columns in sorted_rows)


def test_retile_moves_pieces_of_blocks_not_lines(tables):
    rasters, blocks = tables
    dealt = _inputs(retile(blocks, rasters, 128), "ObjectHashAggregate")
    assert dealt and not any("line" in columns for columns in dealt)
