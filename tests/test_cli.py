import pytest

from tallyline.cli import build_parser, main, run_job
from tallyline.jobs import JOBS, discover_queries
from tallyline.sources.tables import (
    LOOKUP_PROBES,
    RIDE_EVENTS,
    SIDE_NUMBERS,
    TITLE_FEED,
)
from tests.support import FileFeed, at, ride_event, rows


def run_cli(spark, *arguments):
    run_job(spark, build_parser().parse_args([str(argument) for argument in arguments]))


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert (
            exc_info.value.code == 0 and f"tallyline {name}" in capsys.readouterr().out
        )


def test_standard_queries_can_be_listed_and_run(spark, small_data, capsys):
    main(["list-queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())
    run_cli(spark, "query", "--name", "nearest_free_taxis", "--data-dir", small_data)
    assert "distance_km" in capsys.readouterr().out


def test_prints_rows_to_stdout_or_stderr(spark, tmp_path, capsys):
    probes_dir = (
        FileFeed(spark, LOOKUP_PROBES, tmp_path).deliver([(1, "a"), (2, None)]).folder
    )
    numbers_dir = FileFeed(spark, SIDE_NUMBERS, tmp_path).deliver([(2,), (1,)]).folder
    for side_input in (numbers_dir, "[2, 1]"):
        run_cli(
            spark,
            "attach-numbers",
            "--probes",
            probes_dir,
            "--numbers",
            side_input,
            "--print",
            "stderr",
        )
        assert capsys.readouterr() == ("", "1\ta: [1, 2]\n2\tnull\n")

    (tmp_path / "text.txt").write_text("fox, fox!")
    run_cli(
        spark, "word-frequency", "--text", tmp_path / "text.txt", "--print", "stdout"
    )
    assert capsys.readouterr() == ("fox\t2\n", "")


def test_passes_options_to_batch_job(spark, tmp_path):
    events = FileFeed(spark, RIDE_EVENTS, tmp_path).deliver(
        [ride_event(n, n, "END", 0, n * 60, taxi=n) for n in (1, 2, 3)]
    )
    options = ["--at", "2024-03-04T00:02", "--lon", "-73.96", "--lat", "40.78"]
    run_cli(
        spark,
        "free-taxis-near",
        "--events",
        events.folder,
        *options,
        "--save",
        tmp_path / "result",
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, 1, at(60), 0.0),
        (2, 2, at(120), 0.0),
    ]


def test_passes_options_to_streaming_job(spark, tmp_path):
    feed = FileFeed(spark, TITLE_FEED, tmp_path).deliver(
        [(seq, 0, seq, at(0), title) for seq, title in enumerate("abb")]
    )
    options = ["--window-s", 20, "--slide-s", 10, "--size", 1]
    run_cli(
        spark,
        "hot-titles",
        "--feed",
        feed.folder,
        "--output",
        tmp_path / "job",
        *options,
    )
    leaderboard = spark.read.parquet(str(tmp_path / "job/leaderboard"))
    assert rows(leaderboard, "window_start", "title") == [(at(-10), "b"), (at(0), "b")]
