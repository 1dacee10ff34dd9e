"""All spectral bands of a scene in one image."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.names import compact_stamp
from scenelake.operators.blocks import retile
from scenelake.operators.catalog import SCENE_KEY
from scenelake.operators.rasters import GRID_FIELDS
from scenelake.operators.warp import reproject
from scenelake.plans import workspace as ws
from scenelake.sources.images import write_images

IMAGE_TILE = 128


def spectral_channels(rasters: DataFrame, grids: DataFrame, specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which raster gives which channel of each scene's image, and a report of scenes without one.

    Channels are numbered from 1 by rising wavelength of their bands; bands
    without one come last, equal ones in order of their names.  Scenes with two
    rasters of one band, or with rasters on different grids, are reported.
    """
    bands = F.broadcast(specs.where("kind = 'spectral'").select("band", "centre_nm"))  # the product's bands, a list that doesn't grow
    named = rasters.join(bands, "band").join(grids, "raster_id").dropna(subset=SCENE_KEY)
    grid = F.struct(*[F.col(f"profile.{f}") for f in GRID_FIELDS])
    order = F.struct(F.col("centre_nm").isNull(), "centre_nm", "band", "raster_id", "west", "north", "res", "out_width", "out_height", "profile")
    scenes = named.groupBy(*SCENE_KEY).agg(F.min(grid).alias("least"), F.max(grid).alias("most"), F.count_distinct("band").alias("bands"), F.sort_array(F.collect_list(order)).alias("members"))
    reason = F.when(F.size("members") > F.col("bands"), "band with two rasters").when(F.col("least") != F.col("most"), "bands on different grids")
    scenes = scenes.withColumn("reason", reason)
    members = scenes.where("reason IS NULL").select(*SCENE_KEY, F.posexplode("members").alias("at", "m"))
    return members.select(*SCENE_KEY, (F.col("at") + 1).alias("channel"), "m.*").drop("col1", "centre_nm"), scenes.where("reason IS NOT NULL").select(*SCENE_KEY, "reason")


def write_multispectral_images(
    rasters: DataFrame, blocks: DataFrame, headers: DataFrame, grids: DataFrame, specs: DataFrame, out_dir: str, schema: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write one longitude/latitude image for each scene, with a channel for each spectral band.

    Samples are digital numbers, not stretched.  Returns a row for each channel
    (``SCENE_KEY, channel, band, raster_id, width, height, dn_sum``), the report
    of scenes without an image, and the manifest of files; all are stored in
    ``schema``, as ``spectral_channels``, ``spectral_rejects`` and ``spectral_images``.
    """
    members, report = spectral_channels(rasters, grids, specs)
    members = ws.overwrite_table(members, schema, "spectral_members")
    report = ws.overwrite_table(report, schema, "spectral_rejects")
    warped = ws.overwrite_table(reproject(blocks, headers, grids.join(members.select("raster_id"), "raster_id", "left_semi")), schema, "spectral_blocks")
    total = F.aggregate("values", F.lit(0).cast("long"), lambda acc, v: acc + F.coalesce(v, F.lit(0)))
    sums = warped.groupBy("raster_id").agg(F.sum(total).alias("dn_sum"))
    rows = members.join(sums, "raster_id", "left").select(
        *SCENE_KEY, "channel", "band", "raster_id", F.col("out_width").alias("width"), F.col("out_height").alias("height"), F.coalesce("dn_sum", F.lit(0)).alias("dn_sum"))

    path = F.concat(F.lit(out_dir.rstrip("/") + "/"), F.concat_ws("_", "tile", compact_stamp(F.col("timestamp")), "resolution"), F.lit("_spectral.tif"))
    placed = members.withColumn("image_id", path)
    images = placed.groupBy("image_id").agg(
        F.min_by(F.struct("west", "north", "res", "out_width", "out_height", "profile"), "channel").alias("first"), F.max("channel").alias("channels"),
        F.when(F.max(F.col("profile.dtype") != "uint8"), "uint16").otherwise("uint8").alias("dtype"))
    plan = images.select(
        "image_id", F.col("image_id").alias("path"), F.lit(4326).alias("epsg"), F.col("first.out_width").alias("width"), F.col("first.out_height").alias("height"), "channels", "dtype",
        F.col("first.profile.nodata").alias("nodata"), F.col("first.west").alias("x0"), F.col("first.north").alias("y0"), F.col("first.res").alias("dx"), (-F.col("first.res")).alias("dy"), F.lit(IMAGE_TILE).alias("tile"))
    warped_headers = members.select("raster_id", F.col("profile").withField("width", F.col("out_width")).withField("height", F.col("out_height")).alias("profile"))
    tiles = retile(warped, warped_headers, IMAGE_TILE).drop("channel").join(placed.select("raster_id", "image_id", "channel"), "raster_id")
    manifest = ws.overwrite_table(write_images(tiles, plan), schema, "spectral_images")
    return ws.overwrite_table(rows, schema, "spectral_channels"), report, manifest
