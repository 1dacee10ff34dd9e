"""Ready-to-run jobs over a folder of landing tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``landing_files``, ``raster_profiles``, ``scene_blocks``,
``ground_points``, ``band_specs``) and returns the job's result as a
DataFrame.  They wire the readers of ``scenelake.sources.tables`` to the
operators with default parameters; the operators themselves take DataFrames
and parameters and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.operators import blocks as blk
from scenelake.operators import catalog as cat
from scenelake.operators import composite as comp
from scenelake.operators import export as ex
from scenelake.operators import geometry as geo
from scenelake.operators import mosaic
from scenelake.operators import points as pts
from scenelake.operators import rasters as ras
from scenelake.operators import series
from scenelake.operators import stages as st
from scenelake.operators import spectral, stats
from scenelake.operators import warp
from scenelake.plans import workflow
from scenelake.plans import workspace as ws
from scenelake.sources import images
from scenelake.sources import tables as t
from scenelake.streaming import images as arriving

# Default output layout: root, catalog and schema of the stage directories.
DEFAULT_ROOT = ws.DEFAULT_IMAGE_ROOT
DEFAULT_CATALOG_NAME = "main"
DEFAULT_SCHEMA_NAME = "scenes"


def _rasters(spark: SparkSession, d: str) -> DataFrame:
    return ras.raster_names(t.raster_headers(spark, d), t.landing_events(spark, d))


def _midpoint_listing_id(events: DataFrame) -> int:
    """Median listing id: a split point that leaves work on both sides."""
    value = events.agg(F.percentile_approx("listing_id", 0.5, 1000)).first()[0]
    return int(value) if value is not None else 0


# -- names and paths ---------------------------------------------------------

def scene_metadata(spark: SparkSession, d: str) -> DataFrame:
    return cat.scene_metadata(t.landing_events(spark, d))


def scene_crs(spark: SparkSession, d: str) -> DataFrame:
    return cat.scene_crs(t.landing_events(spark, d))


def name_rejects(spark: SparkSession, d: str) -> DataFrame:
    rejects = cat.name_rejects(t.landing_events(spark, d))
    return ws.overwrite_table(rejects, ws.DEFAULT_SCHEMA, "quarantine_names")


def path_join(spark: SparkSession, d: str) -> DataFrame:
    return cat.path_join(t.landing_events(spark, d))


def suffix_swap(spark: SparkSession, d: str) -> DataFrame:
    return cat.suffix_swap(t.landing_events(spark, d))


def base_name(spark: SparkSession, d: str) -> DataFrame:
    return cat.base_name(t.landing_events(spark, d))


def scheme_rewrite(spark: SparkSession, d: str) -> DataFrame:
    return cat.scheme_rewrite(t.landing_events(spark, d))


def output_paths(spark: SparkSession, d: str) -> DataFrame:
    raw = cat.raw_catalog(t.landing_events(spark, d))
    return cat.output_paths(raw, DEFAULT_ROOT, DEFAULT_CATALOG_NAME, DEFAULT_SCHEMA_NAME)


def duplicate_outputs(spark: SparkSession, d: str) -> DataFrame:
    return cat.duplicate_outputs(cat.raw_catalog(t.landing_events(spark, d)))


def scene_inventory(spark: SparkSession, d: str) -> DataFrame:
    return cat.scene_inventory(t.landing_events(spark, d))


def listing_completeness(spark: SparkSession, d: str) -> DataFrame:
    return cat.listing_completeness(t.landing_events(spark, d), t.band_specs(spark, d))


# -- catalog tables ------------------------------------------------------------

def raw_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Write the raw table (replacing rows and schema) and return it."""
    ws.use_namespace(spark, ws.DEFAULT_CATALOG, ws.DEFAULT_SCHEMA)
    return ws.overwrite_table(cat.raw_catalog(t.landing_events(spark, d)), ws.DEFAULT_SCHEMA, "raw")


def new_files(spark: SparkSession, d: str) -> DataFrame:
    events = t.landing_events(spark, d)
    return cat.new_files(events, _midpoint_listing_id(events))


def catalog_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Build the file catalog from the older half of the events, then merge the rest."""
    events = t.landing_events(spark, d)
    split = _midpoint_listing_id(events)
    older = ws.overwrite_table(cat.file_versions(events.where(F.col("listing_id") <= split)),
                               ws.DEFAULT_SCHEMA, "file_catalog")
    merged = cat.merge_catalog(older, events.where(F.col("listing_id") > split))
    stored = ws.overwrite_table(merged, ws.DEFAULT_SCHEMA, "file_catalog_next")
    return stored.select(*cat.CATALOG_COLUMNS)


def table_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Set up the namespace (twice, harmlessly), store the listing as 'raw', read it back."""
    schema = ws.DEFAULT_SCHEMA + "_roundtrip"
    ws.use_namespace(spark, ws.DEFAULT_CATALOG, schema)
    ws.use_namespace(spark, ws.DEFAULT_CATALOG, schema)
    listing = t.read_table(spark, d, "landing_files").select(
        "listing_id", "prefix", "file_name", "length", "modified_at", "listed_at"
    )
    ws.overwrite_table(listing, schema, "raw")
    return spark.read.table(ws.table_name(schema, "raw"))


def table_overwrite(spark: SparkSession, d: str) -> DataFrame:
    """Store the listing as T, then overwrite T with the raw catalog, twice."""
    schema = ws.DEFAULT_SCHEMA
    ws.overwrite_table(t.read_table(spark, d, "landing_files"), schema, "stage_t")
    raw = cat.raw_catalog(t.landing_events(spark, d))
    ws.overwrite_table(raw, schema, "stage_t")
    # Writing the same rows again must leave the table unchanged.
    return ws.overwrite_table(raw, schema, "stage_t")


def missing_rasters(spark: SparkSession, d: str) -> DataFrame:
    events = t.landing_events(spark, d)
    decoded = t.raw_blocks(spark, d).select("raster_id").distinct()
    report = cat.missing_rasters(
        cat.raw_catalog(events), events, t.header_status(spark, d), decoded, t.raster_headers(spark, d)
    )
    return ws.overwrite_table(report, ws.DEFAULT_SCHEMA, "quarantine_missing_rasters")


# -- rasters and scenes -----------------------------------------------------------

def band_filter(spark: SparkSession, d: str) -> DataFrame:
    # every raster counts, also one whose header could not be read
    ids = t.header_status(spark, d).select("raster_id", F.lit(None).alias("profile"))
    return ras.band_filter(ras.raster_names(ids, t.landing_events(spark, d))).select("raster_id", "tile", "timestamp", "band", "resolution")


def scene_completeness(spark: SparkSession, d: str) -> DataFrame:
    return ras.scene_completeness(_rasters(spark, d))


def composite_grid(spark: SparkSession, d: str) -> DataFrame:
    return ras.composite_grid(_rasters(spark, d))


def grid_mismatch(spark: SparkSession, d: str) -> DataFrame:
    out = ras.grid_mismatch(_rasters(spark, d))
    return ws.overwrite_table(out, ws.DEFAULT_SCHEMA, "composite_errors")


def gold_manifest(spark: SparkSession, d: str) -> DataFrame:
    gold = cat.stage_dir(DEFAULT_ROOT, DEFAULT_CATALOG_NAME, DEFAULT_SCHEMA_NAME, "gold")
    return ras.gold_manifest(_rasters(spark, d), gold)


def crs_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return ras.crs_mismatch(_rasters(spark, d))


def tile_latest_scene(spark: SparkSession, d: str) -> DataFrame:
    return ras.tile_latest_scene(ras.scene_completeness(_rasters(spark, d)))


# -- blocks and pixels ----------------------------------------------------------------

def channel_select(spark: SparkSession, d: str) -> DataFrame:
    return blk.channel_select(t.unique_blocks(spark, d), (1,))


def pixel_view(spark: SparkSession, d: str) -> DataFrame:
    return blk.pixel_view(t.unique_blocks(spark, d), t.raster_headers(spark, d))


def retile(spark: SparkSession, d: str) -> DataFrame:
    headers = t.raster_headers(spark, d)
    return blk.retile(t.unique_blocks(spark, d), headers, 128)


def overviews(spark: SparkSession, d: str) -> DataFrame:
    return blk.overviews(t.unique_blocks(spark, d), t.raster_headers(spark, d))


def block_validation(spark: SparkSession, d: str) -> DataFrame:
    report = blk.block_validation(t.raw_blocks(spark, d), t.raster_headers(spark, d))
    return ws.overwrite_table(report, ws.DEFAULT_SCHEMA, "quarantine_blocks")


def reflectance(spark: SparkSession, d: str) -> DataFrame:
    return stats.reflectance(t.unique_blocks(spark, d), t.raster_headers(spark, d))


def rgb_stretch(spark: SparkSession, d: str) -> DataFrame:
    return stats.rgb_stretch(_rasters(spark, d), t.unique_blocks(spark, d))


def band_statistics(spark: SparkSession, d: str) -> DataFrame:
    return stats.band_statistics(t.unique_blocks(spark, d), t.raster_headers(spark, d))


def band_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return stats.band_percentiles(_rasters(spark, d), t.unique_blocks(spark, d))


def band_histogram(spark: SparkSession, d: str) -> DataFrame:
    return stats.band_histogram(_rasters(spark, d), t.unique_blocks(spark, d))


# -- composites -------------------------------------------------------------------------

def rgb_composite(spark: SparkSession, d: str) -> DataFrame:
    return comp.rgb_composite(_rasters(spark, d), t.unique_blocks(spark, d))


def composite_summary(spark: SparkSession, d: str) -> DataFrame:
    return comp.composite_summary(_rasters(spark, d), t.unique_blocks(spark, d))


def rgb_quicklook(spark: SparkSession, d: str) -> DataFrame:
    return comp.rgb_quicklook(_rasters(spark, d), t.unique_blocks(spark, d), t.raster_headers(spark, d), level=1)


def _grids(spark: SparkSession, d: str) -> DataFrame:
    headers = t.raster_headers(spark, d)
    rejects = geo.warp_rejects(t.read_table(spark, d, "raster_profiles"), headers)
    return geo.target_grid(headers, rejects)


def warped_composite_summary(spark: SparkSession, d: str) -> DataFrame:
    return comp.warped_composite_summary(_rasters(spark, d), t.raw_blocks(spark, d), t.raster_headers(spark, d), _grids(spark, d))


# -- geometry ------------------------------------------------------------------------------

def raster_bounds(spark: SparkSession, d: str) -> DataFrame:
    return geo.raster_bounds(t.raster_headers(spark, d))


def pixel_coordinates(spark: SparkSession, d: str) -> DataFrame:
    headers = t.raster_headers(spark, d)
    blocks = blk.channel_select(t.unique_blocks(spark, d), (1,)).where(F.col("level") == 0)
    return geo.pixel_coordinates(blk.pixel_view(blocks, headers, keep=("profile",)))


def warp_rejects(spark: SparkSession, d: str) -> DataFrame:
    rejects = geo.warp_rejects(t.read_table(spark, d, "raster_profiles"), t.raster_headers(spark, d))
    return ws.overwrite_table(rejects, ws.DEFAULT_SCHEMA, "quarantine_warp")


def target_grid(spark: SparkSession, d: str) -> DataFrame:
    return _grids(spark, d)


def warp_nearest(spark: SparkSession, d: str) -> DataFrame:
    """Channel 1 of each raster on its longitude/latitude grid, one row for each pixel."""
    return warp.block_warp(t.raw_blocks(spark, d), t.raster_headers(spark, d), _grids(spark, d))


def reproject(spark: SparkSession, d: str) -> DataFrame:
    return warp.reproject(t.raw_blocks(spark, d), t.raster_headers(spark, d), _grids(spark, d))


# -- points ------------------------------------------------------------------------------------

def point_transform(spark: SparkSession, d: str) -> DataFrame:
    return pts.point_transform(t.ground_points(spark, d))


def utm_to_lonlat(spark: SparkSession, d: str) -> DataFrame:
    return pts.utm_to_lonlat(t.ground_points(spark, d))


def lonlat_to_utm(spark: SparkSession, d: str) -> DataFrame:
    return pts.lonlat_to_utm(t.ground_points(spark, d))


def point_sample(spark: SparkSession, d: str) -> DataFrame:
    points = t.read_table(spark, d, "ground_points")
    return pts.point_sample(points, t.raster_headers(spark, d), t.unique_blocks(spark, d))


def scene_timeseries(spark: SparkSession, d: str) -> DataFrame:
    """Per tile and ground point, the sample of every scene and band over time."""
    rasters = ws.overwrite_table(_rasters(spark, d), ws.DEFAULT_SCHEMA, "series_rasters")
    return series.scene_timeseries(t.read_table(spark, d, "ground_points"), rasters, t.unique_blocks(spark, d))


def vegetation_monthly(spark: SparkSession, d: str) -> DataFrame:
    """Per tile and month, the mean vegetation index of all cloud-free pixels."""
    return series.vegetation_monthly(t.unique_blocks(spark, d).where("channel = 1 AND level = 0"), _rasters(spark, d))


def clear_mosaic(spark: SparkSession, d: str) -> DataFrame:
    """A cloud-free true-colour map of the world: each cell's newest clear pixel."""
    return mosaic.clear_mosaic(_rasters(spark, d), t.unique_blocks(spark, d).where("channel = 1 AND level = 0"))


# -- image files ---------------------------------------------------------------------------

def _rasters_with_blocks(spark: SparkSession, d: str) -> DataFrame:
    return t.raster_headers(spark, d).join(t.raw_blocks(spark, d).select("raster_id").distinct(),
                                           "raster_id", "left_semi")


def cog_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Write every raster as a COG in the job's folder; return the manifest.

    Rasters that could not be written are stored in a report table instead.
    """
    out_dir = ws.image_dir(spark, "cog")
    manifest = ws.overwrite_table(
        ex.write_cogs(t.unique_blocks(spark, d), _rasters_with_blocks(spark, d), out_dir),
        ws.DEFAULT_SCHEMA, "cog_manifest",
    )
    return manifest.where(F.col("error").isNull()).select(
        "raster_id", "path", "width", "height", "channels", "levels"
    )


def geotiff_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Write each reprojected raster (channel 1) as a longitude/latitude GeoTIFF."""
    headers = t.raster_headers(spark, d)
    grids = st.silver_grids(headers).where("res IS NOT NULL")
    tiles = warp.reproject(t.raw_blocks(spark, d), headers, grids).withColumnRenamed("raster_id", "image_id")
    out_dir = ws.image_dir(spark, "geotiff")
    paths = ex.unique_image_names(grids).select(
        "raster_id", F.concat(F.lit(out_dir + "/"), F.col("name")).alias("path")
    )
    manifest = ws.overwrite_table(
        images.write_images(tiles, ex.grid_images(grids, headers, paths)), ws.DEFAULT_SCHEMA, "geotiff_manifest"
    )
    return manifest.where(F.col("error").isNull()).select("image_id", "path", "channels")


# -- stage chain ---------------------------------------------------------------------------

def run_stages(spark: SparkSession, d: str, upto: str = "gold", schema: str = ws.DEFAULT_SCHEMA, image_bands: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Run the stages up to ``upto`` on the landing tables; returns the stored tables by name."""
    raw = cat.raw_catalog(t.landing_events(spark, d))
    return workflow.run_stages(spark, raw, t.raster_headers(spark, d), t.unique_blocks(spark, d), upto, schema=schema, image_bands=image_bands)


def bronze_catalog(spark: SparkSession, d: str) -> DataFrame:
    return run_stages(spark, d, "bronze", schema=ws.DEFAULT_SCHEMA + "_bronze")["bronze"]


def silver_catalog(spark: SparkSession, d: str) -> DataFrame:
    return run_stages(spark, d, "silver", schema=ws.DEFAULT_SCHEMA + "_silver")["silver"]


def gold_composites(spark: SparkSession, d: str) -> DataFrame:
    return run_stages(spark, d, "gold", schema=ws.DEFAULT_SCHEMA + "_gold", image_bands=cat.VISIBLE_BANDS)["gold"]


def rgb_workflow(spark: SparkSession, d: str) -> DataFrame:
    return run_stages(spark, d, "gold", schema=ws.DEFAULT_SCHEMA + "_workflow", image_bands=cat.VISIBLE_BANDS)["gold"]


def lineage_trace(spark: SparkSession, d: str) -> DataFrame:
    tables = run_stages(spark, d, "gold", schema=ws.DEFAULT_SCHEMA + "_lineage", image_bands=cat.VISIBLE_BANDS)
    return st.lineage_trace(tables["gold"], tables["silver"], tables["bronze"])


def image_workflow(spark: SparkSession, d: str) -> DataFrame:
    """Run all stages on the image files of the table ``image_files``; per scene, its composite's size and sums."""
    return workflow.image_workflow(spark, t.read_table(spark, d, "image_files"), schema=ws.DEFAULT_SCHEMA + "_images")["composites"]


def stream_image_files(spark: SparkSession, d: str) -> DataFrame:
    """Catalog the rows of ``image_files`` as arriving files, those that can't be decoded included."""
    arrivals = spark.readStream.schema(arriving.ARRIVAL_SCHEMA).parquet(f"{d.rstrip('/')}/image_files.parquet*")
    return arriving.stream_image_files(arrivals, ws.DEFAULT_SCHEMA, "arrivals", ws.run_dir(spark, "arrivals"))


def multispectral_images(spark: SparkSession, d: str) -> DataFrame:
    """One multi-channel image of all spectral bands for each scene; per channel, its band, size and sum."""
    out_dir = ws.image_dir(spark, "multispectral")
    rows, report, manifest = spectral.write_multispectral_images(
        _rasters(spark, d), t.raw_blocks(spark, d), t.raster_headers(spark, d), _grids(spark, d), t.band_specs(spark, d), out_dir, ws.DEFAULT_SCHEMA)
    return rows
