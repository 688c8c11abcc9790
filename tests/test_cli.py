"""Tests for the CLI commands, run in-process on the shared test SparkSession."""

import pytest

from farelane.cli import main
from farelane.jobs import all_jobs
from farelane.plans import durations
from farelane.plans.warehouse.layers import Warehouse
from farelane.sources.schemas import RAW_FORMATS
from farelane.sources.tables import raw_table
from tests.support.awkward import NUM_RIDES, make_log_line
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_tables


@pytest.fixture
def saved(spark, tmp_path):
    """Return a function that runs a command with ``--save`` and reads back its output."""

    def run_command(*args):
        main([*map(str, args), "--save", str(tmp_path / "saved")])
        return spark.read.parquet(str(tmp_path / "saved"))

    return run_command


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_run_passes_parameters_and_shows_rows(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, riders=[{"first_name": "Brian"}, {"first_name": "Zoë"}]
    )
    main(["run", "similar_first_names", data_dir, "target=Zoe", "size=1"])
    stdout = capsys.readouterr().out
    assert "Zoë" in stdout
    assert "Brian" not in stdout


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "tables"],
        ["run", "split_riders", "tables", "sed=1"],
        ["run", "split_riders", "tables", "seed"],
        ["update", "replies", "feed"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_sql_can_query_raw_clean_and_joined_tables(saved, awkward_dir):
    statement = """
        SELECT
            (SELECT count(DISTINCT ride_id) FROM joined_all) AS kept,
            (SELECT count(service) FROM Rides) AS with_service,
            (SELECT count(service) < count(*) FROM raw_rides) AS had_gaps
    """
    assert_rows_equal(
        saved("sql", awkward_dir, statement), [(NUM_RIDES, NUM_RIDES, True)]
    )


def test_load_builds_tables_from_raw_layer(spark, saved, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "lake"))
    for name in RAW_FORMATS:
        warehouse.land(name, raw_table(spark, awkward_dir, name))
    assert saved("load", warehouse.root, "--database", "loaded").count() == 14
    assert spark.table("loaded.rides").count() == NUM_RIDES


def test_update_ingests_log_files_from_inbox(saved, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/day.log").write_text(
        f"{make_log_line(1, 2, -101)}\n{make_log_line(1, 2, 3)}\n"
    )
    assert_rows_equal(saved("update", "playcounts", tmp_path), [(1, 2, 2, 8)])


def test_update_scores_requests_with_saved_model(spark, saved, tmp_path):
    rides = [{"id": "1", "cancelled": 0, "distance": 100, "duration": 60}]
    durations.score_durations(
        spark, write_tables(tmp_path / "tables", rides=rides), str(tmp_path)
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1.json").write_text(
        r'{"request_id": 7, "body": "{\"distance\": 5}"}'
    )
    replies_df = saved(
        "update", "replies", tmp_path, "--model", tmp_path / "duration_model"
    )
    assert_rows_equal(replies_df, [(7, "ok", 60.0)])
