"""Georeferencing: extents of rasters, and the grids they are reprojected onto."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions import projection as proj

EDGE_POINTS = 21  # points per raster edge, ends included


# Reference SQL (DuckDB dialect): the latest readable header of each raster
# and its outer extent.
RASTER_BOUNDS_SQL = """
WITH latest AS (
  SELECT raster_id, arg_max(profile, struct_pack(read_at := read_at, profile := profile)) AS p
  FROM raster_profiles WHERE profile IS NOT NULL GROUP BY raster_id
)
SELECT raster_id, p.epsg AS epsg, p.x0 AS west, p.y0 + p.height * p.dy AS south,
       p.x0 + p.width * p.dx AS east, p.y0 AS north
FROM latest
"""


def raster_bounds(headers: DataFrame) -> DataFrame:
    """Outer extent of each raster in its own CRS."""
    p = "profile"
    return headers.select(
        "raster_id",
        F.col(f"{p}.epsg").alias("epsg"),
        F.col(f"{p}.x0").alias("west"),
        (F.col(f"{p}.y0") + F.col(f"{p}.height") * F.col(f"{p}.dy")).alias("south"),
        (F.col(f"{p}.x0") + F.col(f"{p}.width") * F.col(f"{p}.dx")).alias("east"),
        F.col(f"{p}.y0").alias("north"),
    )


def pixel_coordinates(pixels: DataFrame) -> DataFrame:
    """Map coordinates of each pixel centre in the raster's own CRS.

    ``pixels`` is a ``pixel_view`` that keeps the column ``profile``.
    """
    return pixels.select(
        "raster_id", "py", "px",
        F.col("profile.epsg").alias("epsg"),
        (F.col("profile.x0") + (F.col("px") + 0.5) * F.col("profile.dx")).alias("x"),
        (F.col("profile.y0") + (F.col("py") + 0.5) * F.col("profile.dy")).alias("y"),
    )


def _edge_points(headers: DataFrame) -> DataFrame:
    """21 evenly spaced points along each of the four outer edges (84 rows)."""
    p = "profile"
    n = EDGE_POINTS - 1
    w = F.col(f"{p}.width") * F.col(f"{p}.dx")
    h = F.col(f"{p}.height") * F.col(f"{p}.dy")
    pts = headers.select(
        "raster_id", "profile", F.explode(F.sequence(F.lit(0), F.lit(4 * EDGE_POINTS - 1))).alias("k")
    )
    edge = (F.col("k") / EDGE_POINTS).cast("int")
    t = F.pmod(F.col("k"), F.lit(EDGE_POINTS)).cast("double") / n
    x0, y0 = F.col(f"{p}.x0"), F.col(f"{p}.y0")
    x = (
        F.when(edge == 0, x0 + t * w)          # top
        .when(edge == 1, x0 + t * w)           # bottom
        .when(edge == 2, x0)                   # left
        .otherwise(x0 + w)                     # right
    )
    y = (
        F.when(edge == 0, y0)
        .when(edge == 1, y0 + h)
        .when(edge == 2, y0 + t * h)
        .otherwise(y0 + t * h)
    )
    corner = (
        F.when(F.col("k") == 0, F.lit("tl"))
        .when(F.col("k") == EDGE_POINTS + n, F.lit("br"))
    )
    return pts.select(
        "raster_id", "profile", x.alias("ex"), y.alias("ey"), corner.alias("corner"),
        proj.utm_zone(F.col(f"{p}.epsg")).alias("zone"), proj.utm_south(F.col(f"{p}.epsg")).alias("south"),
    )


def transformed_extent(headers: DataFrame) -> DataFrame:
    """Per UTM raster, bounds of its edge points in longitude/latitude.

    Longitudes are kept unwrapped (central meridian plus offset) so that an
    extent reaching past +-180 stays visible.  Edge rows of one raster are
    produced together, so the aggregation combines almost fully map-side.
    """
    pts = _edge_points(headers.where(proj.is_utm(F.col("profile.epsg"))))
    pts = proj.tm_to_lonlat(pts, "ex", "ey", "zone", "south", "lon", "lat", wrap=False)
    return pts.groupBy("raster_id").agg(
        F.first("profile").alias("profile"),
        F.min("lon").alias("west"), F.max("lon").alias("east"),
        F.min("lat").alias("south"), F.max("lat").alias("north"),
        F.max(F.when(F.col("corner") == "tl", F.struct("lon", "lat"))).alias("tl"),
        F.max(F.when(F.col("corner") == "br", F.struct("lon", "lat"))).alias("br"),
        F.count("lon").alias("n_ok"),
    )


def warp_rejects(profile_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rasters that cannot be reprojected, with the first reason that applies.

    ``profile_rows`` is raster_profiles as stored (to see rasters with only
    NULL headers); ``headers`` is one readable profile per raster.
    """
    all_ids = profile_rows.select("raster_id").distinct()
    hdr = all_ids.join(headers, "raster_id", "left")
    ext = transformed_extent(headers).select("raster_id", "west", "east", "south", "north", "n_ok")
    j = hdr.join(ext, "raster_id", "left")
    p = "profile"
    epsg = F.col(f"{p}.epsg")
    # Pole on the grid of the raster's zone (north or south false northing).
    pole_y = F.when(proj.utm_south(epsg), F.lit(proj.SOUTH_FALSE_NORTHING - proj.POLE_NORTHING)).otherwise(
        F.lit(proj.POLE_NORTHING)
    )
    x0, y0 = F.col(f"{p}.x0"), F.col(f"{p}.y0")
    x1 = x0 + F.col(f"{p}.width") * F.col(f"{p}.dx")
    y1 = y0 + F.col(f"{p}.height") * F.col(f"{p}.dy")
    utm_pole = proj.is_utm(epsg) & (F.lit(proj.FALSE_EASTING).between(x0, x1)) & pole_y.between(y1, y0)
    geo = epsg == 4326
    crosses = F.when(geo, (x0 < -180.0) | (x1 > 180.0)).otherwise(
        (F.col("west") < -180.0) | (F.col("east") > 180.0)
    )
    pole = F.when(geo, (y0 >= 90.0) | (y1 <= -90.0)).otherwise(
        utm_pole | (F.col("north") >= 90.0) | (F.col("south") <= -90.0)
    )
    reason = (
        F.when(F.col(p).isNull(), F.lit("no_profile"))
        .when(epsg.isNull(), F.lit("no_crs"))
        .when(~proj.is_supported(epsg), F.lit("unsupported_crs"))
        .when(~((F.col(f"{p}.dx") > 0) & (F.col(f"{p}.dy") < 0)), F.lit("not_north_up"))
        .when(F.coalesce(crosses, F.lit(False)), F.lit("crosses_antimeridian"))
        .when(F.coalesce(pole, F.lit(False)), F.lit("contains_pole"))
    )
    return j.select("raster_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def target_grid(headers: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """The longitude/latitude grid each UTM raster is reprojected onto.

    Bounds of 21 transformed points per edge; square pixel size from the
    transformed top-left to bottom-right diagonal over the pixel diagonal;
    sizes rounded half up; origin (west, north).
    """
    ext = transformed_extent(headers)
    if rejects is not None:
        ext = ext.join(rejects.select("raster_id"), "raster_id", "left_anti")
    else:
        ok = (F.col("profile.dx") > 0) & (F.col("profile.dy") < 0)
        ext = ext.where(ok & (F.col("west") >= -180.0) & (F.col("east") <= 180.0)
                        & (F.col("north") < 90.0) & (F.col("south") > -90.0))
    w, h = F.col("profile.width"), F.col("profile.height")
    diag = F.sqrt((F.col("br.lon") - F.col("tl.lon")) ** 2 + (F.col("br.lat") - F.col("tl.lat")) ** 2)
    res = diag / F.sqrt(w.cast("double") ** 2 + h.cast("double") ** 2)
    out = ext.select(
        "raster_id", "profile",
        proj.wrap_longitude(F.col("west")).alias("west"),
        "north", "east", "south", res.alias("res"),
    )
    return out.select(
        "raster_id", "west", "north", "res",
        F.floor((F.col("east") - F.col("west")) / F.col("res") + 0.5).cast("int").alias("out_width"),
        F.floor((F.col("north") - F.col("south")) / F.col("res") + 0.5).cast("int").alias("out_height"),
    ).where(F.col("res") > 0)
