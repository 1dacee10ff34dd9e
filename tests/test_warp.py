import random

import pyarrow as pa
import pytest
from rasters import BLOCKS, cut, make_headers, warped_pixels

from scenelake import jobs
from scenelake.operators import blocks as blk
from scenelake.operators.geometry import target_grid
from scenelake.sources import tables as t


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_block_warp_equals_looking_up_each_pixel(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    headers = t.raster_headers(spark, tables)
    pixels = blk.pixel_view(t.unique_blocks(spark, tables), headers).where("channel = 1 AND level = 0")
    grids = jobs.target_grid(spark, tables).join(pixels.select("raster_id").distinct(), "raster_id")
    assert rows(jobs.warp_nearest(spark, tables)) == rows(warped_pixels(pixels, headers, grids))


@pytest.mark.parametrize("size", [7, 8])
def test_retile_and_overviews_equal_plain_loops(spark, size):
    rng = random.Random(size)
    samples = [[rng.choice([None, 9, rng.randrange(200)]) for _ in range(30)] for _ in range(19)]
    headers = make_headers(spark, {"r": (32633, 30, 19, 1, "uint8", 9.0, 0.0, 0.0, 1.0, -1.0, size)})
    blocks = spark.createDataFrame(cut("r", samples, size), BLOCKS)
    for other in (3, 16, 40):
        assert rows(blk.retile(blocks, headers, other).select(BLOCKS.replace(",", "").split()[::2])) == sorted(cut("r", samples, other), key=repr)
    want, level = [], 0
    while max(len(samples), len(samples[0])) > size:
        level += 1
        lines = []
        for y in range(0, len(samples), 2):
            covered = [[v for line in samples[y:y + 2] for v in line[x:x + 2] if v not in (None, 9)] for x in range(0, len(samples[0]), 2)]
            lines.append([int(sum(c) / len(c) + 0.5) if c else 9 for c in covered])
        samples = lines
        want += [("r", 1, level, y, x, dn) for y, line in enumerate(samples) for x, dn in enumerate(line)]
    assert rows(blk.overviews(blocks, headers)) == sorted(want, key=repr)
