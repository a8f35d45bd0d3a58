import bisect
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tallyline.functions.geo import CITY_GRID, Grid, Segment
from tallyline.functions.numbers import count_below, floor_div, money_sum, to_cents
from tallyline.functions.text import split_at_non_word_runs, split_at_spaces
from tallyline.functions.times import (
    floor_time,
    timestamp_literal,
    utc_date,
    utc_hour,
    format_utc_timestamp,
)
from tallyline.sources.literals import literal_table
from tests.support import TAXI_RANK

LINE = Segment("a", "b", "c", "d")
FOUR_FLOATS = "a float, b float, c float, d float"


def evaluate(spark, expression, schema, records):
    return (
        literal_table(spark, records, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize(
    "split, cases",
    [
        (
            split_at_spaces,
            {
                " a  b ": ["", "a", "", "b"],
                "": [""],
                "  ": [],
                None: [],
                "a\tb": ["a\tb"],
            },
        ),
        (
            split_at_non_word_runs,
            {
                "it's naïve_1!": ["it", "s", "na", "ve_1"],
                "-a": ["", "a"],
                "": [""],
                "?!": [],
            },
        ),
    ],
)
def test_split_drops_only_trailing_empty_tokens(spark, split, cases):
    actual = evaluate(spark, split("line"), "line string", [(line,) for line in cases])
    assert [tokens or [] for tokens in actual] == list(cases.values())


def test_floor_div_is_exact_for_negatives_and_beyond_double_precision(spark):
    values = [-11, -10, -1, 0, 9, 2**62 + 9]
    assert evaluate(spark, floor_div(col("n"), 10), "n bigint", zip(values)) == [
        value // 10 for value in values
    ]


@pytest.mark.parametrize("size", [0, 1, 7, 8])
def test_count_below_matches_bisect_left(spark, size):
    values = list(range(0, 2 * size, 2))
    probes = range(-1, 17)
    actual = evaluate(spark, count_below(values, "n"), "n bigint", zip(probes))
    assert actual == [bisect.bisect_left(values, probe) for probe in probes]


def test_half_cents_round_away_from_zero(spark):
    assert evaluate(
        spark, to_cents(col("x")), "x float", zip([0.125, -0.125, 2.675])
    ) == [13, -13, 267]


def test_money_sums_are_exact_in_any_order(spark):
    cents = random.Random(1).choices(range(-500, 100_000), k=5000)
    prices = literal_table(
        spark,
        [(value / 100,) for value in cents] + [(1e300,), (-1e300,)],
        "price double",
    )
    for num_partitions in (1, 7):
        assert (
            prices.repartition(num_partitions).agg(money_sum("price")).first()[0]
            == sum(cents) / 100
        )


def test_time_functions_use_utc(spark):
    ts = timestamp_literal(datetime(1969, 12, 31, 23, 59, 55, 500_000))
    result = spark.range(1).select(
        floor_time(ts, 10), utc_hour(ts), utc_date(ts), format_utc_timestamp(ts)
    )
    assert list(result.toArrow().to_pylist()[0].values()) == [
        datetime(1969, 12, 31, 23, 59, 50, tzinfo=UTC),
        23,
        date(1969, 12, 31),
        "1969-12-31 23:59:55",
    ]


def test_bounding_box_compares_floats_with_double_bounds(spark):
    inside = [TAXI_RANK, (-74.0, 40.5), (-74.0, 41.0)]
    outside = [
        (-73.7, 40.75),
        (-74.05, 40.75),
        (0.0, 0.0),
        (math.nan, 40.75),
        (None, 40.75),
    ]
    actual = evaluate(
        spark,
        CITY_GRID.contains("lon", "lat"),
        "lon float, lat float",
        inside + outside,
    )
    assert actual == [True] * len(inside) + [False] * len(outside)


def test_cell_ids_are_not_clamped(spark):
    points = [TAXI_RANK, (-74.0, 40.5), (0.0, 0.0), (181.0, 0.0), (math.nan, 0.0)]
    cell_ids = evaluate(
        spark, CITY_GRID.cell("lon", "lat"), "lon float, lat float", points
    )
    assert cell_ids == [50295, 100035, 8252892, None, None]


def test_cell_center_round_trips_to_cell_id(spark):
    CITY_GRID.register_sql_functions(spark)
    centers = spark.sql("SELECT id, cell_center(int(id)) AS point FROM range(100000)")
    assert (
        centers.where(
            "cell_of(point.lon, point.lat) = id AND in_city(point.lon, point.lat)"
        ).count()
        == 100_000
    )


def test_legacy_and_corrected_distances_differ_only_in_east_west_component(spark):
    segments = [(-74.0, 40.5, -74.0, 41.0), (-74.0, 40.75, -73.75, 40.75)]
    assert evaluate(spark, LINE.legacy_km(), FOUR_FLOATS, segments) == pytest.approx(
        [55.125, 27.449], abs=1e-3
    )
    assert evaluate(spark, LINE.km(), FOUR_FLOATS, segments) == pytest.approx(
        [55.125, 20.880], abs=1e-3
    )


def test_headings_follow_legacy_convention(spark):
    endpoints = [
        (-74.0, 40.7),
        (-74.01, 40.75),
        (-74.0, 40.8),
        (-73.9, 40.75),
        (-74.0, 40.75),
    ]
    headings = evaluate(
        spark,
        LINE.legacy_heading(),
        FOUR_FLOATS,
        [(-74.0, 40.75, *end) for end in endpoints],
    )
    assert headings == [89, 179, 269, 359, 359]


def test_grid_supports_any_hemisphere(spark):
    grid = Grid(west=-1.0, east=3.0, south=-3.0, north=-1.0, lon_step=1.0, lat_step=1.0)
    assert evaluate(
        spark,
        grid.cell("lon", "lat"),
        "lon float, lat float",
        [(-0.5, -1.5), (2.5, -2.5)],
    ) == [0, 7]
    assert evaluate(spark, grid.center("cell"), "cell int", [(7,)]) == [
        {"lon": 2.5, "lat": -2.5}
    ]


def test_grid_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="west < east"):
        Grid(west=-73.0, east=-74.0, south=40.0, north=41.0, lon_step=0.1, lat_step=0.1)
