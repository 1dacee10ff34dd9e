"""Raster-level operators: naming rasters, grouping them into scenes, and
choosing the grid a composite takes.

A raster is one decodable file, identified by its full path (``raster_id``).
Its scene fields come from the listing whose ``prefix/file_name`` is that
path.  These operators work on one row per raster, so their shuffles are
small compared with block or pixel work.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions import names
from scenelake.operators.catalog import SCENE_KEY, VISIBLE_BANDS, gold_image_name, with_scene_fields

GRID_FIELDS = ["epsg", "width", "height", "x0", "y0", "dx", "dy"]


def listed_paths(events: DataFrame) -> DataFrame:
    """Distinct ``path -> file_name`` pairs of the listing."""
    rows = events.where(F.col("prefix").isNotNull() & F.col("file_name").isNotNull())
    return rows.select(
        names.path_join(F.col("prefix"), F.col("file_name")).alias("path"), "file_name"
    ).distinct()


def raster_names(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Readable rasters with their scene fields.

    Columns: raster_id, profile, tile, timestamp, band, resolution.  A raster
    with no listing, or whose name fails the naming rule, has NULL fields.
    """
    paths = with_scene_fields(listed_paths(events)).drop("crs")
    joined = headers.join(paths, headers["raster_id"] == paths["path"], "left")
    return joined.select("raster_id", "profile", "tile", "timestamp", "band", "resolution")


def band_filter(rasters: DataFrame, bands: Iterable[str] = VISIBLE_BANDS) -> DataFrame:
    """Keep rasters whose band is exactly one of ``bands`` (case-sensitive)."""
    return rasters.where(F.col("band").isin(list(bands)))


def scene_rasters(rasters: DataFrame, bands: Iterable[str] = VISIBLE_BANDS) -> DataFrame:
    """Visible-band rasters with a complete scene key, plus the band's channel.

    ``channel`` is the band's position in ``bands`` counted from 1, so with the
    default order B04 is red (1), B03 green (2) and B02 blue (3).
    """
    bands = list(bands)
    channel = F.lit(None).cast("int")
    for i, b in reversed(list(enumerate(bands, start=1))):
        channel = F.when(F.col("band") == b, F.lit(i)).otherwise(channel)
    keyed = band_filter(rasters, bands).where(
        F.col("tile").isNotNull() & F.col("timestamp").isNotNull() & F.col("resolution").isNotNull()
    )
    return keyed.withColumn("channel", channel)


def scene_completeness(rasters: DataFrame, bands: Iterable[str] = VISIBLE_BANDS) -> DataFrame:
    """Per scene, rasters per visible band and a completeness status."""
    bands = list(bands)
    sr = scene_rasters(rasters, bands)
    counts = [F.count(F.when(F.col("band") == b, F.col("raster_id"))).alias(f"n_{b.lower()}") for b in bands]
    out = sr.groupBy(*SCENE_KEY).agg(*counts)
    cols = [F.col(f"n_{b.lower()}") for b in bands]
    dup = F.greatest(*cols) > 1
    missing = F.least(*cols) == 0
    status = F.when(dup, F.lit("duplicate_band")).when(missing, F.lit("missing_band")).otherwise(F.lit("complete"))
    return out.select(*SCENE_KEY, *cols, status.alias("status"))


def _grid(prefix: str = "profile") -> list:
    return [F.col(f"{prefix}.{f}").alias(f) for f in GRID_FIELDS]


def composite_grid(rasters: DataFrame, bands: Iterable[str] = VISIBLE_BANDS) -> DataFrame:
    """Per scene, the reference raster whose grid the composite takes.

    The reference is the raster of the first band present in ``bands`` order,
    the smaller raster_id between two of one band.  ``same_grid`` says whether
    every visible-band raster of the scene shares its grid; since the grid
    fields have a total order, that holds exactly when the least and greatest
    grids agree, so one aggregation answers both questions.
    """
    sr = scene_rasters(rasters, bands)
    grid = F.struct(*_grid())
    agg = sr.groupBy(*SCENE_KEY).agg(
        F.min(F.struct("channel", "raster_id", "profile")).alias("ref"),
        F.min(grid).alias("gmin"),
        F.max(grid).alias("gmax"),
    )
    return agg.select(
        *SCENE_KEY,
        F.col("ref.raster_id").alias("ref_raster_id"),
        *[F.col(f"ref.profile.{f}").alias(f) for f in GRID_FIELDS],
        F.col("ref.profile.dtype").alias("dtype"),
        F.col("gmin").eqNullSafe(F.col("gmax")).alias("same_grid"),
    )


def grid_mismatch(rasters: DataFrame, grids: DataFrame | None = None,
                  bands: Iterable[str] = VISIBLE_BANDS) -> DataFrame:
    """Visible-band rasters whose grid differs from their scene's reference.

    ``differs`` names the differing grid fields in a fixed order.
    """
    sr = scene_rasters(rasters, bands)
    grids = composite_grid(rasters, bands) if grids is None else grids
    ref = grids.select(*SCENE_KEY, "ref_raster_id", *[F.col(f).alias(f"ref_{f}") for f in GRID_FIELDS])
    joined = sr.join(ref, SCENE_KEY)
    diffs = [F.when(~F.col(f"profile.{f}").eqNullSafe(F.col(f"ref_{f}")), F.lit(f)) for f in GRID_FIELDS]
    out = joined.select(*SCENE_KEY, "raster_id", "band", F.array_compact(F.array(*diffs)).alias("differs"))
    return out.where(F.size("differs") > 0)


def eligible_scenes(rasters: DataFrame, bands: Iterable[str] = VISIBLE_BANDS) -> DataFrame:
    """Scenes a composite may be built for: one grid and no band twice.

    Columns: scene key, ref_raster_id and the reference grid fields, plus
    ``block_size`` of the reference raster.
    """
    bands = list(bands)
    sr = scene_rasters(rasters, bands)
    grid = F.struct(*_grid())
    per_band = [F.count(F.when(F.col("band") == b, 1)).alias(f"n{i}") for i, b in enumerate(bands)]
    agg = sr.groupBy(*SCENE_KEY).agg(
        F.min(F.struct("channel", "raster_id", "profile")).alias("ref"),
        F.min(grid).alias("gmin"),
        F.max(grid).alias("gmax"),
        *per_band,
    )
    no_dup = F.greatest(*[F.col(f"n{i}") for i in range(len(bands))]) <= 1
    ok = F.col("gmin").eqNullSafe(F.col("gmax")) & no_dup
    return agg.where(ok).select(
        *SCENE_KEY,
        F.col("ref.raster_id").alias("ref_raster_id"),
        F.col("ref.profile").alias("ref_profile"),
    )


def gold_manifest(rasters: DataFrame, gold_dir: str, bands: Iterable[str] = VISIBLE_BANDS) -> DataFrame:
    """Per scene, the composite's output path, its channel sources and ``ok``.

    ``sources`` is sorted by channel then raster_id; ``ok`` is true when the
    scene would be composited (one grid, no band twice).
    """
    bands = list(bands)
    sr = scene_rasters(rasters, bands)
    grid = F.struct(*_grid())
    per_band = [F.count(F.when(F.col("band") == b, 1)).alias(f"n{i}") for i, b in enumerate(bands)]
    agg = sr.groupBy(*SCENE_KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col("channel").cast("int").alias("channel"), "raster_id"))).alias("sources"),
        F.min(grid).alias("gmin"),
        F.max(grid).alias("gmax"),
        *per_band,
    )
    no_dup = F.greatest(*[F.col(f"n{i}") for i in range(len(bands))]) <= 1
    path = F.concat(F.lit(gold_dir.rstrip("/") + "/"), gold_image_name(F.col("tile"), F.col("timestamp"), F.col("resolution")))
    return agg.select(
        *SCENE_KEY,
        path.alias("gold_storage_path"),
        "sources",
        (F.col("gmin").eqNullSafe(F.col("gmax")) & no_dup).alias("ok"),
    )


def crs_mismatch(rasters: DataFrame) -> DataFrame:
    """Rasters whose header CRS disagrees with the zone implied by their tile."""
    tile_epsg = names.tile_epsg(F.col("tile"))
    out = rasters.select(
        "raster_id", "tile", F.col("profile.epsg").alias("header_epsg"), tile_epsg.alias("tile_epsg")
    )
    return out.where(
        F.col("header_epsg").isNotNull() & F.col("tile_epsg").isNotNull()
        & (F.col("header_epsg") != F.col("tile_epsg"))
    )


def tile_latest_scene(completeness: DataFrame) -> DataFrame:
    """Per tile, the most recent complete scene and the number of complete scenes.

    Ties on time go to the finer resolution (fewer metres), then to the
    smaller resolution text.  Two aggregations, no per-tile sort, so a tile
    holding a large share of scenes is combined map-side like any other.
    """
    complete = completeness.where(F.col("status") == "complete").select(*SCENE_KEY)
    per_tile = complete.groupBy("tile").agg(
        F.max("timestamp").alias("latest"), F.count(F.lit(1)).alias("complete_scenes")
    )
    latest = complete.join(per_tile, "tile").where(F.col("timestamp") == F.col("latest"))
    best = latest.groupBy("tile", "timestamp", "complete_scenes").agg(
        F.min(F.struct(names.resolution_metres(F.col("resolution")).alias("m"), F.col("resolution"))).alias("r")
    )
    return best.select("tile", "timestamp", F.col("r.resolution").alias("resolution"), "complete_scenes")
