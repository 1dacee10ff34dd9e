"""Catalog operators over file-discovery events.

These work on the listing of files as it lands (one row per discovery event)
and produce the raw catalog, parsed scene metadata, output plans and data
quality reports.  All of them are narrow projections or aggregations keyed by
file, path or scene; none collects a group larger than one scene's bands
except where a report's output is itself such a list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions import names

VISIBLE_BANDS = ("B04", "B03", "B02")
SCENE_KEY = ["tile", "timestamp", "resolution"]


# Reference SQL (DuckDB dialect) over the landing tables registered as views.
RAW_CATALOG_SQL = """
SELECT DISTINCT prefix, file_name FROM landing_files WHERE file_name IS NOT NULL
"""
PATH_JOIN_SQL = """
SELECT DISTINCT listing_id, prefix || '/' || file_name AS path FROM landing_files
"""
BASE_NAME_SQL = """
SELECT DISTINCT listing_id,
       regexp_extract(prefix || '/' || file_name, '[^/]*$') AS name
FROM landing_files
"""


def with_scene_fields(df: DataFrame, name_col: str = "file_name", crs_tag=names.DEFAULT_CRS_TAG) -> DataFrame:
    """Append tile, timestamp, band, resolution and crs parsed from ``name_col``."""
    meta = names.scene_fields(F.col(name_col), crs_tag)
    return df.withColumn("__meta", meta).select(
        *[c for c in df.columns], *[F.col(f"__meta.{f}").alias(f) for f in
                                    ("tile", "timestamp", "band", "resolution", "crs")]
    )


def scene_metadata(events: DataFrame) -> DataFrame:
    """One row per listing event with the scene fields parsed from its name."""
    return with_scene_fields(events.select("listing_id", "file_name"))


def scene_crs(events: DataFrame) -> DataFrame:
    """One row per distinct tile found in file names, with its UTM code."""
    tiles = scene_metadata(events).where(F.col("tile").isNotNull()).select("tile").distinct()
    epsg = names.tile_epsg(F.col("tile"))
    return tiles.select("tile", epsg.alias("epsg"), names.epsg_tag(epsg).alias("crs"))


def name_rejects(events: DataFrame) -> DataFrame:
    """Listing events whose names cannot be cataloged as scene bands, with a reason.

    ``null_name``: no file name; ``no_match``: the name fails the naming rule;
    ``bad_time``: the name matches but its stamp is no real date-time.
    """
    parsed = with_scene_fields(events.select("listing_id", "prefix", "file_name"))
    reason = (
        F.when(F.col("file_name").isNull(), F.lit("null_name"))
        .when(F.col("tile").isNull(), F.lit("no_match"))
        .when(F.col("timestamp").isNull(), F.lit("bad_time"))
    )
    return parsed.select("listing_id", "prefix", "file_name", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def path_join(events: DataFrame) -> DataFrame:
    """Full path ``prefix/file_name`` of each listing event."""
    return events.select("listing_id", names.path_join(F.col("prefix"), F.col("file_name")).alias("path"))


def suffix_swap(events: DataFrame, suffix: str = ".tif") -> DataFrame:
    """The converted image name of each listed file: last extension replaced."""
    return events.where(F.col("file_name").isNotNull()).select(
        "listing_id", names.with_suffix(F.col("file_name"), suffix).alias("tif_name")
    )


def base_name(events: DataFrame) -> DataFrame:
    """Last segment of each listed file's full path."""
    path = names.path_join(F.col("prefix"), F.col("file_name"))
    return events.select("listing_id", names.base_name(path).alias("name"))


def scheme_rewrite(events: DataFrame, scheme: str = "dbfs:", mount: str = "/dbfs") -> DataFrame:
    """Each distinct prefix with its mounted local directory."""
    prefixes = events.where(F.col("prefix").isNotNull()).select("prefix").distinct()
    return prefixes.select("prefix", names.mount_path(F.col("prefix"), scheme, mount).alias("local_prefix"))


def raw_catalog(events: DataFrame) -> DataFrame:
    """The raw table: one row per distinct (prefix, file_name), file_name set.

    Values are copied byte for byte; re-listings and repeated events collapse.
    """
    return events.where(F.col("file_name").isNotNull()).select("prefix", "file_name").distinct()


def stage_dir(root: str, catalog: str, schema: str, stage: str) -> str:
    """Directory of one stage's images: ``root/catalog/schema/stage``."""
    return f"{root.rstrip('/')}/{catalog}/{schema}/{stage}"


def gold_image_name(tile, timestamp, resolution, suffix: str = "_rgb.tif"):
    """Column: ``tile_YYYYMMDDTHHMMSS_resolution_rgb.tif`` for a scene."""
    return F.concat(tile, F.lit("_"), names.compact_stamp(timestamp), F.lit("_"), resolution, F.lit(suffix))


def output_paths(raw: DataFrame, root: str, catalog: str, schema: str,
                 bands: Iterable[str] = VISIBLE_BANDS) -> DataFrame:
    """Where each raw file's bronze, silver and gold outputs go."""
    tif = names.with_suffix(F.col("file_name"))
    parsed = with_scene_fields(raw.select("prefix", "file_name"))
    gold_ok = F.col("timestamp").isNotNull() & F.col("band").isin(list(bands))
    gold_dir = stage_dir(root, catalog, schema, "gold")
    return parsed.select(
        "prefix",
        "file_name",
        F.concat(F.lit(stage_dir(root, catalog, schema, "bronze") + "/"), tif).alias("bronze_path"),
        F.concat(F.lit(stage_dir(root, catalog, schema, "silver") + "/"), tif).alias("silver_path"),
        F.when(gold_ok, F.concat(F.lit(gold_dir + "/"),
                                 gold_image_name(F.col("tile"), F.col("timestamp"), F.col("resolution"))))
        .alias("gold_path"),
    )


def duplicate_outputs(raw: DataFrame) -> DataFrame:
    """Converted image names claimed by two or more distinct raw files.

    ``sources`` holds the distinct full paths (a NULL prefix written as empty
    text) in byte order.  Pairs are first reduced to distinct (name, pair), so
    only the report's own list is gathered per name.
    """
    pairs = raw.select(
        names.with_suffix(F.col("file_name")).alias("tif_name"),
        "prefix",
        "file_name",
    ).distinct()
    path = F.concat(F.coalesce(F.col("prefix"), F.lit("")), F.lit("/"), F.col("file_name"))
    grouped = pairs.groupBy("tif_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.array_sort(F.collect_set(path)).alias("sources"),
    )
    return grouped.where(F.col("pairs") >= 2).select(
        "tif_name", F.size("sources").cast("long").alias("n"), "sources"
    )


def _matched_names(events: DataFrame) -> DataFrame:
    """Distinct file names that match the naming rule with a real time."""
    distinct_names = events.where(F.col("file_name").isNotNull()).select("file_name").distinct()
    return with_scene_fields(distinct_names).where(F.col("timestamp").isNotNull())


def scene_inventory(events: DataFrame) -> DataFrame:
    """Per tile: scenes, band files, bands and the sensing time span."""
    matched = _matched_names(events)
    return matched.groupBy("tile").agg(
        F.count_distinct("timestamp", "resolution").alias("scenes"),
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("band").alias("bands"),
        F.min("timestamp").alias("first_sensed"),
        F.max("timestamp").alias("last_sensed"),
    )


def expected_bands(specs: DataFrame) -> DataFrame:
    """Per product resolution, the sorted array of bands listed at it."""
    return (
        specs.select("band", F.explode("resolutions").alias("resolution"))
        .groupBy("resolution")
        .agg(F.array_sort(F.collect_set("band")).alias("expected"))
    )


def listing_completeness(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Per scene, the expected bands no listed file provides, and unexpected extras.

    The band dimension is fixed and tiny, so it is broadcast.
    """
    scenes = _matched_names(events).groupBy(*SCENE_KEY).agg(F.collect_set("band").alias("listed_bands"))
    joined = scenes.join(F.broadcast(expected_bands(specs)), "resolution", "left")
    expected = F.coalesce(F.col("expected"), F.array().cast("array<string>"))
    return joined.select(
        *SCENE_KEY,
        F.size("listed_bands").cast("long").alias("listed"),
        F.array_sort(F.array_except(expected, F.col("listed_bands"))).alias("missing"),
        F.array_sort(F.array_except(F.col("listed_bands"), expected)).alias("extra"),
    )


def new_files(events: DataFrame, cutoff: int) -> DataFrame:
    """Listed files not yet in a raw catalog built from events up to ``cutoff``.

    NULL prefixes compare equal (a null-safe anti join).
    """
    listed = events.where(F.col("file_name").isNotNull())
    known = raw_catalog(listed.where(F.col("listing_id") <= cutoff))
    fresh = (
        listed.where(F.col("listing_id") > cutoff)
        .groupBy("prefix", "file_name")
        .agg(F.min("listing_id").alias("first_listing_id"))
    )
    cond = fresh["prefix"].eqNullSafe(known["prefix"]) & (fresh["file_name"] == known["file_name"])
    return fresh.join(known, cond, "left_anti").select("prefix", "file_name", "first_listing_id")


CATALOG_COLUMNS = ["prefix", "file_name", "length", "modified_at", "listing_id", "first_listed_at"]


def file_versions(events: DataFrame) -> DataFrame:
    """Latest version of each (prefix, file_name) in a batch of events.

    The latest is the greatest modified_at, then listed_at, then listing_id.
    The returned frame also keeps ``listed_at`` of that version so that later
    merges can apply the same ordering.
    """
    rows = events.where(F.col("prefix").isNotNull() & F.col("file_name").isNotNull())
    latest = F.max(F.struct("modified_at", "listed_at", "listing_id", "length")).alias("v")
    return rows.groupBy("prefix", "file_name").agg(latest, F.min("listed_at").alias("first_listed_at")).select(
        "prefix", "file_name",
        F.col("v.length").alias("length"),
        F.col("v.modified_at").alias("modified_at"),
        F.col("v.listing_id").alias("listing_id"),
        "first_listed_at",
        F.col("v.listed_at").alias("listed_at"),
    )


def merge_catalog(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert a batch of events into a file catalog keyed by (prefix, file_name).

    New files are inserted; a file whose new version is later replaces its
    row; every other row is carried over unchanged.  Nothing is deleted.
    ``catalog`` has the columns of ``file_versions``.
    """
    incoming = file_versions(events)
    cur = catalog.alias("c")
    new = incoming.alias("n")
    joined = cur.join(new, ["prefix", "file_name"], "full_outer")
    c_order = F.struct(F.col("c.modified_at"), F.col("c.listed_at"), F.col("c.listing_id"))
    n_order = F.struct(F.col("n.modified_at"), F.col("n.listed_at"), F.col("n.listing_id"))
    take_new = F.col("c.listing_id").isNull() | (
        F.col("n.listing_id").isNotNull() & (n_order > c_order)
    )

    def pick(name: str):
        return F.when(take_new, F.col(f"n.{name}")).otherwise(F.col(f"c.{name}")).alias(name)

    first = F.least(F.col("c.first_listed_at"), F.col("n.first_listed_at")).alias("first_listed_at")
    return joined.select(
        "prefix", "file_name", pick("length"), pick("modified_at"), pick("listing_id"), first, pick("listed_at")
    )


def missing_rasters(raw: DataFrame, events: DataFrame, header_status: DataFrame,
                    decoded_ids: DataFrame, headers: DataFrame) -> DataFrame:
    """Listed scene files that never became usable rasters, with the reason.

    ``empty``: the most recent listing of the file has length 0;
    ``unreadable_header``: only NULL profiles were read for its path;
    ``not_decoded``: anything else (no header read, or no block decoded).
    ``decoded_ids`` holds distinct raster_id values that have blocks.
    """
    candidates = raw.where(F.col("prefix").isNotNull() & names.matches_scene_name(F.col("file_name")))
    candidates = candidates.withColumn("path", names.path_join(F.col("prefix"), F.col("file_name")))
    usable = headers.select("raster_id").join(decoded_ids, "raster_id", "left_semi")
    missing = candidates.join(usable, candidates["path"] == usable["raster_id"], "left_anti")
    last_event = (
        events.where(F.col("prefix").isNotNull() & F.col("file_name").isNotNull())
        .groupBy("prefix", "file_name")
        .agg(F.max(F.struct("listed_at", "listing_id", "length")).alias("last"))
    )
    status = header_status.withColumnRenamed("raster_id", "path")
    out = missing.join(last_event, ["prefix", "file_name"], "left").join(status, "path", "left")
    length = F.col("last.length")
    reason = (
        F.when(length == 0, F.lit("empty"))
        .when(F.col("readable") == F.lit(False), F.lit("unreadable_header"))
        .otherwise(F.lit("not_decoded"))
    )
    return out.select("prefix", "file_name", length.alias("length"), reason.alias("reason"))
