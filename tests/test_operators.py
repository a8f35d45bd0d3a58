"""Test operators against plain Python references on small, multi-partition datasets."""

import collections
import itertools
import time
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from tallyline.operators import ordered
from tallyline.operators.containment import with_substring_match
from tallyline.operators.keyed import first_per_key, last_per_key
from tallyline.operators.ordered import (
    expand_ranges,
    repeat_rows,
    with_running_aggregates,
    write_sorted,
)
from tallyline.operators.ranking import top_per_group
from tallyline.operators.sql import conform_to_schema, register
from tallyline.operators.user_functions import apply_per_window, apply_steps, with_setup
from tallyline.operators.windows import (
    SlidingWindows,
    aggregate_over_spans,
    sum_over_spans,
    top_over_spans,
)
from tallyline.plans.side_data import SideTableTooLargeError, collect_side_table
from tallyline.sources.literals import literal_table
from tests.support import at, rows


def partition_sizes(df):
    return [size for _, size in rows(df.groupBy(spark_partition_id()).count())]


def test_first_and_last_per_key_take_all_columns_from_one_row(spark):
    records = [(1, 5, 2, "late"), (1, 5, 1, None), (1, 4, 3, "old")]
    df = literal_table(spark, records, "k int, t int, seq int, v string")
    assert rows(first_per_key(df, ["k"], ["seq"], count("*"))) == [(1, 5, 1, None, 3)]
    assert rows(last_per_key(df, ["k"], ["t", "seq"])) == [(1, 5, 2, "late")]


@pytest.mark.parametrize("size", [2, 1001])
def test_top_per_group_handles_small_and_large_limits(spark, size):
    top_df = top_per_group(
        spark.range(9000).selectExpr("id", "id = 0 AS alone"),
        ["alone"],
        [desc("id")],
        size,
    )
    assert rows(top_df, "place", "id") == [(1, 0)] + [
        (rank, 9000 - rank) for rank in range(1, size + 1)
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_carry_across_range_partitions(
    spark, many_partitions, include_current
):
    rng = random.Random(3)
    records = [
        (rng.choice([None, 0, 0, 0, 1, 2]), seq, rng.randint(-9, 9))
        for seq in range(300)
    ]
    df = literal_table(spark, records, "k int, seq int, total int").withColumn(
        "peak", col("total")
    )

    expected = []
    for key, seq, _ in records:
        values = [
            value
            for other_key, _, value in records[: seq + include_current]
            if other_key == key
        ]
        expected.append(
            (seq, sum(values) if values else None, max(values, default=None))
        )
    result_df = with_running_aggregates(
        df,
        ["k"],
        ["seq"],
        {"total": F.sum, "peak": F.max},
        include_current=include_current,
    )
    assert rows(result_df, "seq", "total", "peak") == expected


def test_running_aggregates_spread_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(4000).selectExpr("0 AS k", "id", "1 AS n")
    assert (
        max(
            partition_sizes(
                with_running_aggregates(df, ["k"], ["id"], {"n": F.sum}).where(
                    "n = id + 1"
                )
            )
        )
        < 1400
    )


@pytest.mark.parametrize("most_files", [2, 100])
def test_write_sorted_is_globally_sorted_in_file_name_order(
    spark, tmp_path, many_partitions, monkeypatch, most_files
):
    monkeypatch.setattr(ordered, "_MOST_ORDERED_FILES", most_files)
    written_df = write_sorted(
        spark.range(1000).repartition(3), [desc("id")], str(tmp_path / "sorted")
    )
    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    assert 1 < len(files) <= most_files
    assert [
        value for file in files for value in pq.read_table(file)["id"].to_pylist()
    ] == list(range(999, -1, -1))
    assert rows(written_df) == [
        (position, 1000 - position) for position in range(1, 1001)
    ]


def test_expand_ranges_splits_long_range_across_partitions(spark):
    ranges_df = literal_table(
        spark,
        [("hot", 6, 405), ("none", 6, 5), ("one", 7, 7)],
        "k string, a int, b int",
    )
    expanded_df = expand_ranges(ranges_df, "a", "b", "n", chunk=7)
    assert rows(expanded_df, "k", "n") == [("hot", n) for n in range(6, 406)] + [
        ("one", 7)
    ]
    assert max(partition_sizes(expanded_df)) < 200


def test_rows_are_repeated_in_chunks(spark):
    counts_df = literal_table(
        spark, [("a", 1), ("b", 3), ("c", 7)], "k string, n bigint"
    )
    assert (
        rows(repeat_rows(counts_df, "n", chunk=3))
        == [("a",)] + [("b",)] * 3 + [("c",)] * 7
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.booleans(),
            st.integers(-300, 300),
            st.integers(-1, 600),
            st.integers(-3, 3),
        )
    )
)
def test_sums_over_spans_match_per_step_sums(spark, records):
    spans = [
        (key, first, first + length, weight) for key, first, length, weight in records
    ]
    df = literal_table(
        spark, spans, "k boolean, span_first bigint, span_last bigint, w bigint"
    )
    keyed_sums = collections.Counter()
    global_sums = collections.Counter()
    for key, first, last, weight in spans:
        for step in range(first, last + 1):
            keyed_sums[key, step] += weight
            global_sums[step] += weight
    assert rows(sum_over_spans(df, ["k"], ["w"], "step")) == sorted(
        (*key, w) for key, w in keyed_sums.items()
    )
    assert rows(aggregate_over_spans(df, ["sum(w)"], "step")) == sorted(
        global_sums.items()
    )


def test_top_over_spans_matches_brute_force(spark):
    rng = random.Random(4)
    pane_counts = collections.Counter(
        (rng.randrange(245, 265), int(rng.paretovariate(0.3))) for _ in range(2000)
    )
    spans = [
        (item % 2, item, first, first + 5, n)
        for (first, item), n in pane_counts.items()
    ]
    df = literal_table(
        spark,
        spans,
        "g bigint, item bigint, span_first bigint, span_last bigint, n bigint",
    )

    sums = collections.defaultdict(collections.Counter)
    for group, item, first, last, n in spans:
        for step in range(first, last + 1):
            sums[step, group][item] += n
    expected = [
        (*key, *entry, rank)
        for key, counts in sums.items()
        for rank, entry in enumerate(
            sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:20],
            start=1,
        )
    ]
    assert rows(top_over_spans(df, ["g"], "item", "n", 20, "step")) == sorted(expected)


def test_panes_map_to_windows_when_length_is_not_a_multiple_of_slide(spark):
    windows = SlidingWindows(length_s=10, slide_s=4)
    starts = range(-20, 20, windows.pane_s)
    panes_df = literal_table(spark, zip(starts), "s int").selectExpr(
        "s", "timestamp_seconds(s) AS pane_start"
    )
    for start, first, last in rows(
        windows.spans(panes_df), "s", "span_first", "span_last"
    ):
        assert list(range(first, last + 1)) == [
            i for i in range(-20, 20) if i * 4 <= start < i * 4 + 10
        ]
        assert windows.last_complete(start) == max(
            i for i in range(-20, 20) if i * 4 + 10 <= start + 2
        )


@pytest.mark.parametrize("filler", [0, 10_000])
def test_substring_match_is_consistent_for_short_and_long_texts(spark, filler):
    lines = ["alpha=1", "alphabet soup", "", "-" * filler, "café=100%", None, "alpha=1"]
    probes = [
        "",
        "é",
        "%",
        "alph",
        "alpha=1",
        "alpha=12",
        "bet soup",
        "1\nalpha",
        "=1alpha",
        "Alpha",
        "a_p",
        None,
    ]
    probes += ["\0", "=1\0", "alphabet soup", "xalphabet", "phabet soup!", "-" * 20]
    side_df = literal_table(spark, zip(lines), "line string")
    probes_df = literal_table(spark, zip(probes), "probe string")
    expected = {
        probe: probe is not None and any(probe in line for line in lines if line)
        for probe in probes
    }
    actual = rows(with_substring_match(probes_df, "probe", side_df))
    assert dict(actual) == expected and len(actual) == len(probes)


@pytest.mark.parametrize("lines, found", [([], False), ([None], False), ([""], True)])
def test_empty_string_matches_any_non_null_line(spark, lines, found):
    side_df = literal_table(spark, zip(lines), "line string")
    probes_df = literal_table(spark, [("",)], "probe string")
    assert rows(with_substring_match(probes_df, "probe", side_df)) == [("", found)]


def test_shared_key_prefix_does_not_slow_down_large_lookup(spark):
    def time_lookup(key_expr):
        side_df = spark.range(0, 440_000, 2).selectExpr(
            f"{key_expr} || '=true' AS line"
        )
        assert side_df.selectExpr("sum(length(line))").first()[0] > 10 * 2**20
        start_time = time.monotonic()
        result_df = with_substring_match(
            spark.range(50_000, numPartitions=1).selectExpr(
                "id", f"{key_expr} AS probe"
            ),
            "probe",
            side_df,
        )
        assert result_df.where("found = (id % 2 = 0)").count() == 50_000
        return time.monotonic() - start_time

    baseline_s = time_lookup("md5(string(id)) || left(sha1(string(id)), 14)")
    assert time_lookup("'spark.sql.keys' || md5(string(id))") <= 2 * baseline_s


def test_collect_side_table_rejects_oversized_table(spark):
    with pytest.raises(SideTableTooLargeError):
        collect_side_table(spark.range(1000), max_bytes=1000)


def test_registered_view_exposes_only_selected_columns(spark):
    register(spark.sql("SELECT 1 AS shown, 2 AS hidden"), "chosen_fields", ["shown"])
    assert spark.sql("SELECT * FROM chosen_fields").columns == ["shown"]


def test_conform_to_schema_matches_by_name_or_position(spark):
    df = spark.sql("SELECT 2 AS n, 'a' AS word")
    assert conform_to_schema(df, "word string, n bigint").dtypes == [
        ("word", "string"),
        ("n", "bigint"),
    ]
    assert conform_to_schema(
        df, "size bigint, label string", by_position=True
    ).first().asDict() == {"size": 2, "label": "a"}


@pytest.mark.parametrize(
    "record_type",
    ["x double", "x double, other string", "x int, word string", "x double, word int"],
)
def test_conform_to_schema_rejects_incompatible_schema(spark, record_type):
    with pytest.raises(ValueError, match="does not fit"):
        conform_to_schema(spark.sql("SELECT 2.5D AS x, 'a' AS word"), record_type)


def test_setup_runs_once_per_task(spark):
    setup_calls = spark.sparkContext.accumulator(0)

    def setup():
        setup_calls.add(1)
        return itertools.count()

    step = with_setup(setup, lambda counter, row: {"seen": next(counter)})
    max_seen = rows(
        apply_steps(spark.range(60_000, numPartitions=3), "seen int", step).agg(
            F.max("seen")
        )
    )
    assert (setup_calls.value, max_seen) == (3, [(19_999,)])


def test_apply_per_window_passes_all_rows_of_large_window_in_order(spark):
    def summarize(start, end, batches):
        ids_per_batch = [batch["id"].to_pylist() for batch in batches]
        values = list(itertools.chain(*ids_per_batch))
        in_order = values == sorted(values)
        yield {
            "start": start,
            "end": end,
            "n": len(values),
            "in_order": in_order,
            "cut": len(ids_per_batch) > 1,
        }

    start = lit(at(0).timestamp()) + expr("if(id < 25000, 0, 5)")
    bounds = {
        "window_start": timestamp_seconds(start),
        "window_end": timestamp_seconds(start + 5),
    }
    df = spark.range(25_001).repartition(3).withColumns(bounds)
    schema = "start timestamp, end timestamp, n int, in_order boolean, cut boolean"
    assert rows(apply_per_window(df, "id", summarize, schema)) == [
        (at(0), at(5), 25_000, True, True),
        (at(5), at(10), 1, True, False),
    ]
