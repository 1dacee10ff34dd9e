"""Jobs over the smallest landing tables, checked against DuckDB or brute force."""

import duckdb
import pytest
from pyspark.sql import functions as F

from scenelake import jobs
from scenelake.operators import catalog as cat
from scenelake.operators import geometry as geo
from scenelake.sources import tables as t

TABLES = ["landing_files", "raster_profiles", "scene_blocks", "ground_points", "band_specs"]


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for n in TABLES:
        con.sql(f"CREATE VIEW {n} AS SELECT * FROM '{tables}/{n}.parquet'")
    return con


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job,sql", [
    (jobs.raw_catalog, cat.RAW_CATALOG_SQL),
    (jobs.path_join, cat.PATH_JOIN_SQL),
    (jobs.base_name, cat.BASE_NAME_SQL),
    (jobs.raster_bounds, geo.RASTER_BOUNDS_SQL),
])
def test_against_reference_sql(spark, tables, duck, job, sql):
    assert _rows(job(spark, tables)) == sorted(map(tuple, duck.sql(sql).fetchall()), key=repr)


def test_pixel_view_round_trips_through_retile(spark, tables):
    headers = t.raster_headers(spark, tables)
    blocks = t.unique_blocks(spark, tables).join(headers, "raster_id", "left_semi")
    from scenelake.operators import blocks as blk
    again = blk.retile(blocks, headers, 16)
    same_size = headers.where(F.col("profile.block_size") == 16).select("raster_id")
    expected = blocks.join(same_size, "raster_id", "left_semi")
    got = again.join(same_size, "raster_id", "left_semi").select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_warp_covers_every_output_pixel(spark, tables):
    grids = jobs.target_grid(spark, tables)
    warped = jobs.warp_nearest(spark, tables)
    per = warped.groupBy("raster_id").agg(F.count("*").alias("n"), F.countDistinct("py", "px").alias("u"))
    check = per.join(grids, "raster_id", "right").select(
        "raster_id", "n", "u", (F.col("out_width") * F.col("out_height")).alias("want"))
    bad = check.where(~((F.col("n") == F.col("want")) & (F.col("u") == F.col("want"))))
    assert bad.count() == 0


def test_point_sample_matches_brute_force(spark, tables, tmp_path):
    """Every (point, raster) pair, tested directly, gives the same hits."""
    from scenelake.functions import projection as proj
    got = jobs.point_sample(spark, tables).select("point_id", "raster_id", "row", "col")
    pts = t.ground_points(spark, tables).where(proj.is_supported(F.col("src_epsg")))
    hdr = t.raster_headers(spark, tables).where(proj.is_supported(F.col("profile.epsg")))
    pairs = pts.crossJoin(hdr.select("raster_id", "profile", F.col("profile.epsg").alias("re")))
    moved = proj.transform_points(pairs, "x", "y", "src_epsg", "re", "gx", "gy")
    # Stored and read back so the pair filter below runs on plain columns.
    moved.write.parquet(str(tmp_path / "moved"))
    moved = spark.read.parquet(str(tmp_path / "moved"))
    p = "profile"
    col = F.floor((F.col("gx") - F.col(f"{p}.x0")) / F.col(f"{p}.dx"))
    row = F.floor((F.col("gy") - F.col(f"{p}.y0")) / F.col(f"{p}.dy"))
    brute = moved.select("point_id", "raster_id", row.cast("int").alias("row"), col.cast("int").alias("col"),
                         F.col(f"{p}.width").alias("w"), F.col(f"{p}.height").alias("h"))
    brute = brute.where((F.col("col") >= 0) & (F.col("row") >= 0) & (F.col("col") < F.col("w"))
                        & (F.col("row") < F.col("h"))).select("point_id", "raster_id", "row", "col")
    assert _rows(got) == _rows(brute)




ODD_JOBS = [
    "scene_metadata", "name_rejects", "suffix_swap", "output_paths", "duplicate_outputs",
    "scene_inventory", "listing_completeness", "catalog_upsert", "missing_rasters", "scene_completeness",
    "composite_grid", "grid_mismatch", "gold_manifest", "tile_latest_scene", "block_validation",
    "band_statistics", "band_percentiles", "band_histogram", "rgb_composite", "composite_summary",
    "warped_composite_summary", "warp_rejects", "reproject", "point_transform", "point_sample",
    "overviews", "rgb_quicklook",
]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_jobs_survive_odd_rows(spark, data_dir, name):
    """Nulls, repeated rows and repeated keys must not break any job."""
    df = getattr(jobs, name)(spark, f"{data_dir}/odd")
    assert df.count() >= 0
