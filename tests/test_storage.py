"""Test shared scratch storage and the sink tables that micro-batches write to."""

import re
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyline.operators.cells import cell_column_filter
from tallyline.plans import lineage
from tallyline.sinks import tables
from tallyline.sinks.cell_table import CellTable
from tallyline.sinks.tables import AppendTable, KeyedTable
from tallyline.sinks.text import write_lines
from tallyline.sources.literals import literal_table
from tallyline.sources.tables import ORDER_CELLS
from tallyline.sources.text import TEXT_FILES
from tallyline.storage import Location, NewLocation
from tests.support import make_dataframe, rows

KEY_VALUE_SCHEMA = "k int, v bigint"


def test_scratch_space_uses_shared_folder_and_cleans_up_on_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(shared_dir.iterdir())
    with lineage.ScratchSpace(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert set(shared_dir.iterdir()) == existing_paths


def test_scratch_space_advance_keeps_only_latest_table(spark):
    with lineage.ScratchSpace(spark) as scratch:
        first_df = scratch.advance(spark.range(1))
        second_df = scratch.advance(first_df.selectExpr("id + 1 AS id"))
        assert rows(second_df) == [(1,)] and not any(
            Location(spark, file).exists() for file in first_df.inputFiles()
        )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(lineage, "SHARED_FOLDER_SETTING", "tallyline.test.unset")
    monkeypatch.setattr(lineage, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        lineage.get_shared_folder(spark)


def test_new_location_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewLocation(spark, str(tmp_path))


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert rows(table.read()) == []
    with pytest.raises(SparkRuntimeException):
        table.append(spark.range(8).where("assert_true(id < 7) IS NULL"), 0)
    assert rows(table.read()) == []
    for batch_id, num_rows in [(0, 2), (0, 5), (1, 1)]:
        table.append(spark.range(num_rows), batch_id)
    assert rows(table.read()) == [(0,), (0,), (1,)]


def test_keyed_table_supports_upserts_deletes_and_time_travel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_MERGE_FACTOR", 2)
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], keep=col("v").isNotNull()
    )
    state, snapshots = {}, {}
    for batch_id in [0, 1, 2, 3, 5, 6, 7, 8, 9, 10]:
        snapshots[batch_id] = {
            key: value for key, value in state.items() if value is not None
        }
        changes = {batch_id % 3: batch_id, 10 + batch_id: batch_id, 7 + batch_id: None}
        table.upsert(literal_table(spark, changes.items(), KEY_VALUE_SCHEMA), batch_id)
        state |= changes

    for batch_id, expected in snapshots.items():
        assert rows(table.read(before=batch_id)) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3

    increments_df = literal_table(
        spark, [(0, 100), (0, 100), (16, 1), (99, 1)], KEY_VALUE_SCHEMA
    )
    assert rows(table.folded(increments_df, {"v": F.sum}, before=11)) == [
        (0, 209),
        (16, 1),
        (99, 1),
    ]


def test_keyed_table_removes_only_superseded_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_READABLE_BATCHES", 1)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"]).replace(
        literal_table(spark, [(0, 0)], KEY_VALUE_SCHEMA), 0
    )
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    for batch_id in range(1, 6):
        table.replace(literal_table(spark, [(batch_id, 0)], KEY_VALUE_SCHEMA), batch_id)
    assert len(table.folder.names()) == 4
    assert [rows(table.read(before=batch_id), "k") for batch_id in (1, 4, 5, 6)] == [
        [(0,)],
        [(3,)],
        [(4,)],
        [(5,)],
    ]


def test_reopened_cell_table_preserves_column_families_and_cells(spark, tmp_path):
    cell = (1, "row", "a", "x", 5, "value")
    CellTable(spark, str(tmp_path), ["a"]).upsert(
        make_dataframe(spark, ORDER_CELLS, [cell]), "first"
    )
    reopened_table = CellTable(spark, str(tmp_path), ["a", "b"], ["a:y"])
    assert (reopened_table.families, rows(reopened_table.versions.read())) == (
        ["a"],
        [cell],
    )
    with pytest.raises(ValueError, match="none of the table's families"):
        CellTable(spark, str(tmp_path), ["a", "b"], ["b:y"])


def test_column_filter_prunes_partitions_of_other_families(spark, tmp_path, capsys):
    table = CellTable(spark, str(tmp_path), ["a", "007"])
    table.upsert(
        make_dataframe(
            spark,
            ORDER_CELLS,
            [(1, "row", family, "x", 5, None) for family in table.families],
        ),
        "first",
    )
    filtered_df = table.read().where(cell_column_filter(["007:x"]))
    filtered_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*family#\d+ = 007", capsys.readouterr().out)
    assert rows(filtered_df, "family") == [("007",)]


@pytest.mark.parametrize("gzip", [False, True])
def test_text_lines_round_trip(spark, tmp_path, gzip):
    lines = [("\ufefffirst",), ("\ufeffsecond",), ("",), (' "padded"\t',), ("",)]
    write_lines(
        literal_table(spark, lines, "line string").coalesce(2),
        str(tmp_path / "text"),
        gzip=gzip,
    )
    assert rows(TEXT_FILES.read(spark, str(tmp_path / "text")), "line") == sorted(lines)
