import math
import random

import pytest
from pyspark.sql import functions as F

from scenelake.functions import projection as proj


def test_latitude_series_matches_newton():
    rng = random.Random(7)
    worst = 0.0
    for _ in range(5000):
        chi = rng.uniform(-1.5707, 1.5707)
        exact = proj._geodetic_from_conformal(chi)
        approx = chi + sum(c * math.sin(2 * j * chi) for j, c in enumerate(proj.LATITUDE_SERIES, 1))
        worst = max(worst, abs(exact - approx))
    assert worst < 1e-14


def test_utm_anchors(spark):
    rows = [(1, 32632, 500000.0, 0.0), (2, 32632, 500000.0, 5983521.66199), (3, 32632, 399960.0, 6000000.0)]
    df = spark.createDataFrame(rows, "id long, e int, x double, y double").withColumn("d", F.lit(4326))
    out = {r.id: r for r in proj.transform_points(df, "x", "y", "e", "d", "lon", "lat").collect()}
    assert out[1].lon == pytest.approx(9.0, abs=1e-11) and out[1].lat == pytest.approx(0.0, abs=1e-11)
    assert out[2].lon == pytest.approx(9.0, abs=1e-9) and out[2].lat == pytest.approx(54.0, abs=1e-9)
    assert out[3].lon == pytest.approx(7.468686705, abs=1e-9)
    assert out[3].lat == pytest.approx(54.138365533, abs=1e-9)


def test_round_trip_and_null_rules(spark):
    rows = [
        (1, 4326, 2.35, 48.85, 32631),
        (2, 4326, -70.6, -33.4, 32719),
        (3, 32631, 448251.0, 5411932.0, 32632),   # UTM to UTM goes through lon/lat
        (4, 4326, None, 10.0, 32631),
        (5, 4326, float("nan"), 10.0, 32631),
        (6, 4326, 3.0, 91.0, 32631),              # latitude out of range
        (7, 3857, 1.0, 1.0, 4326),                # unsupported source
        (8, 4326, 3.0, 40.0, None),               # no target
        (9, 32631, 448251.0, 5411932.0, 32631),   # same code: unchanged
        (10, 4326, 100.0, 10.0, 32631),           # 97 degrees from the meridian
    ]
    df = spark.createDataFrame(rows, "id long, s int, x double, y double, d int")
    out = {r.id: r for r in proj.transform_points(df, "x", "y", "s", "d", "u", "v").collect()}
    for k in (4, 5, 6, 7, 8, 10):
        assert out[k].u is None and out[k].v is None, k
    assert (out[9].u, out[9].v) == (448251.0, 5411932.0)
    back = proj.transform_points(
        spark.createDataFrame([(out[1].u, out[1].v)], "x double, y double")
        .withColumn("s", F.lit(32631)).withColumn("d", F.lit(4326)),
        "x", "y", "s", "d", "lon", "lat",
    ).first()
    assert back.lon == pytest.approx(2.35, abs=1e-11) and back.lat == pytest.approx(48.85, abs=1e-11)


def test_zone_rule(spark):
    df = spark.createDataFrame([(180.0, 1.0), (-180.0, -1.0), (2.99, 0.0)], "lon double, lat double")
    codes = [r.c for r in df.select(proj.utm_epsg_for(F.col("lon"), F.col("lat")).alias("c")).collect()]
    assert codes == [32660, 32701, 32631]
