"""Rasters made up for tests, and pixel-by-pixel versions of what the library does by block."""

from pyspark.sql import functions as F

from scenelake.functions import projection as proj

PROFILE = "epsg: int, width: int, height: int, channels: int, dtype: string, nodata: double, x0: double, y0: double, dx: double, dy: double, block_size: int"
BLOCKS = "raster_id string, channel int, level int, block_row int, block_col int, block_h int, block_w int, values array<int>"


def make_headers(spark, profiles):
    """Headers from a dictionary of profile tuples."""
    return spark.createDataFrame(list(profiles.items()), f"raster_id string, profile struct<{PROFILE}>")


def cut(raster_id, samples, size, channel=1):
    """Block rows of a raster given as a list of lines."""
    rows = []
    for top in range(0, len(samples), size):
        for left in range(0, len(samples[0]), size):
            part = [line[left:left + size] for line in samples[top:top + size]]
            rows.append((raster_id, channel, 0, top // size, left // size, len(part), len(part[0]), [v for line in part for v in line]))
    return rows


def warped_pixels(pixels, headers, grids):
    """``raster_id, py, px, dn``: every output pixel looked up by itself in ``pixels``, rows of the same columns."""
    cells = grids.join(headers, "raster_id").select("*", F.explode(F.sequence(F.lit(0), F.col("out_height") - 1)).alias("py"))
    cells = cells.select("*", F.explode(F.sequence(F.lit(0), F.col("out_width") - 1)).alias("px"))
    cells = cells.select(
        "raster_id", "py", "px", "profile", proj.utm_zone(F.col("profile.epsg")).alias("zone"), proj.utm_south(F.col("profile.epsg")).alias("south"),
        (F.col("west") + (F.col("px") + 0.5) * F.col("res")).alias("lon"), (F.col("north") - (F.col("py") + 0.5) * F.col("res")).alias("lat"))
    placed = proj.lonlat_to_tm(cells, "lon", "lat", "zone", "south", "x", "y")
    row, column = F.floor((F.col("y") - F.col("profile.y0")) / F.col("profile.dy")), F.floor((F.col("x") - F.col("profile.x0")) / F.col("profile.dx"))
    inside = row.between(0, F.col("profile.height") - 1) & column.between(0, F.col("profile.width") - 1)
    placed = placed.select("raster_id", "py", "px", row.alias("row"), column.alias("column"), F.coalesce(inside, F.lit(False)).alias("inside"),
                           F.coalesce("profile.nodata", F.lit(0.0)).cast("int").alias("fill"))
    found = placed.join(pixels.select("raster_id", F.col("py").alias("row"), F.col("px").alias("column"), "dn"), ["raster_id", "row", "column"], "left")
    return found.select("raster_id", "py", "px", F.when(F.col("inside"), F.col("dn")).otherwise(F.col("fill")).alias("dn"))


def stretched(dn):
    """The value that a composite stores for a sample."""
    return int(1 + min(max(min(max(dn / 10000, 0), 1, 0.2) / 0.2 * 254 - 140, 0), 254))
