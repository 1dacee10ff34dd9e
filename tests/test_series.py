"""Time series against plain Python over the same pixels and samples."""

from collections import Counter, defaultdict

import pytest

from scenelake import jobs
from scenelake.operators.blocks import pixel_view
from scenelake.sources import tables as t


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_scene_timeseries(spark, d):
    names = {r.raster_id: (r.tile, r.timestamp, r.resolution, r.band) for r in jobs._rasters(spark, d).collect()}
    want = {}
    for s in sorted(jobs.point_sample(spark, d).collect(), key=lambda s: s.raster_id):
        if (name := names[s.raster_id]) and None not in name:
            want.setdefault((name[0], s.point_id, *name[1:]), (s.raster_id, s.dn))
    got = jobs.scene_timeseries(spark, d).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == want and len(got) == len(want) > 0


def test_vegetation_monthly(spark, d):
    scenes, grids = defaultdict(list), {}
    for r in {r.raster_id: r for r in jobs._rasters(spark, d).collect()}.values():
        if r.band in ("B04", "B8A", "SCL") and None not in (r.tile, r.timestamp, r.resolution):
            scenes[r.tile, r.timestamp, r.resolution].append((r.band, r.raster_id))
            grids[r.raster_id] = tuple(r.profile)[:3] + tuple(r.profile)[6:10]
    scenes = {k: dict(v) for k, v in scenes.items() if sorted(b for b, _ in v) == ["B04", "B8A", "SCL"] and len({grids[i] for _, i in v}) == 1}
    pixels = defaultdict(dict)
    used = {i for v in scenes.values() for i in v.values()}
    for p in pixel_view(t.unique_blocks(spark, d).where("channel = 1 AND level = 0"), t.raster_headers(spark, d)).collect():
        if p.raster_id in used:
            pixels[p.raster_id][p.py, p.px] = p.dn
    count, total, with_pixels = Counter(), Counter(), Counter()
    for (tile, timestamp, resolution), bands in scenes.items():
        month = (tile, resolution, timestamp.date().replace(day=1))
        before = count[month]
        for place, red in pixels[bands["B04"]].items():
            nir, kind = pixels[bands["B8A"]].get(place), pixels[bands["SCL"]].get(place)
            if red and nir and kind not in (None, 0, 1, 3, 8, 9, 10):
                count[month] += 1
                total[month] += (nir - red) / (nir + red)
        with_pixels[month] += count[month] > before
    got = {(r.tile, r.resolution, r.month): r for r in jobs.vegetation_monthly(spark, d).collect()}
    assert {k: (r.scenes, r.pixels) for k, r in got.items()} == {k: (with_pixels[k], n) for k, n in count.items() if n}
    assert all(abs(r.mean_index - total[k] / count[k]) < 1e-9 for k, r in got.items()) and got
