"""Test radius search results and data skipping on documents sorted by a space-filling curve."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array, col

from siftwell import Collection, Field, FieldType, Geo, Index, Query
from siftwell.functions import geo
from siftwell.functions.curve import covering_key_ranges, curve_key
from siftwell.operators.documents import documents, sort_spatially
from tests.brute_force import haversine_m
from tests.support import column, make_df, count_scanned_rows

INDEX = Index("place", "id", [Field("geo", FieldType.POINT)])
POINT = "struct<lon:double,lat:double>"
RNG = random.Random(2)
CENTRES = [(12.5, 47.25), (180, -17), (0, 90), (-70, -89.99), (0, 0), (90, 0)]


def near(lon: float, lat: float) -> tuple[float, float]:
    stddev = 10 ** RNG.uniform(-5, 2)
    lon = (lon + RNG.gauss(0, stddev) + 180) % 360 - 180
    lat = min(max(lat + RNG.gauss(0, stddev), -90), 90)
    return round(lon, 6), round(lat, 6)


POINTS = [near(*centre) for centre in CENTRES for _ in range(500)]


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory):
    df = make_df(
        spark, f"id long, geo {POINT}", enumerate([*POINTS, None, (181, 0), (0, None)])
    )
    index_path = str(tmp_path_factory.mktemp("places") / "index")
    sort_spatially(INDEX, documents(INDEX, df), "geo").write.option(
        "maxRecordsPerFile", 100
    ).parquet(index_path)
    return Collection(INDEX, spark.read.parquet(index_path))


def test_covering_key_ranges_include_boundary_points(spark):
    pairs_df = make_df(spark, f"centre {POINT}, edge {POINT}", zip(POINTS, POINTS[1:]))
    pairs_df = pairs_df.withColumn("radius", geo.distance_m(col("centre"), col("edge")))
    start_cols, length_col = covering_key_ranges(col("centre"), col("radius"))
    for key, starts, length in pairs_df.select(
        curve_key(col("edge")), array(*start_cols), length_col
    ).collect():
        assert sum(start <= key < start + length for start in set(starts)) == 1


@pytest.mark.parametrize(
    "circle",
    [(-179.99, -17, 5000), (45, 89.999, 300), (110, -90, 2e5), (0, 0, 1), (5, 5, 3e7)],
)
def test_radius_filter_matches_brute_force(places, circle):
    expected_ids = [
        n
        for n, point in enumerate(POINTS)
        if haversine_m(*point, *circle[:2]) <= circle[2]
    ]
    assert (
        expected_ids
        and column(places.matches(Query().where(Geo("geo").within(*circle, "m"))), "id")
        == expected_ids
    )


def test_small_radius_skips_most_files_and_negation_returns_all_other_rows(places):
    circle = Geo("geo").within(12.51, 47.25, 300, "m")
    result_df = places.matches(Query().where(circle))
    assert (
        result_df.columns == ["doc_key", "id", "geo"]
        and 0 < result_df.count() < count_scanned_rows(result_df) <= len(POINTS) / 5
    )
    assert (
        places.matches(Query().where(~circle)).count()
        == len(POINTS) + 3 - result_df.count()
    )
