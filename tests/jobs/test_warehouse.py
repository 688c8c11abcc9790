"""Tests for the files and catalog tables written by the warehouse jobs, including reruns."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelane.jobs import stated_sql
from farelane.plans import warehouse
from farelane.plans.warehouse.layers import Warehouse
from farelane.session import overridden
from farelane.sources import sorted_files
from farelane.sources.catalog import Database
from farelane.sources.files import FileFormat
from farelane.sources.tables import raw_table
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    query,
    query_rows,
)

PUBLISHED_TABLES = ["drivers", "joined", "ride_reviews", "riders", "rides"]


def test_context_is_joined_on_home_block_group_and_date(spark, any_dir):
    expected = f"""
        SELECT
            joined.*,
            of_driver.median_income AS driver_median_income,
            of_rider.median_income AS rider_median_income,
            days.* EXCLUDE (station_id, obs_date) REPLACE (weather.events AS events)
        FROM ({stated_sql(warehouse.join_rides)}) AS joined
        LEFT JOIN demographics AS of_driver ON of_driver.block_group = driver_home_block[:12]
        LEFT JOIN demographics AS of_rider ON of_rider.block_group = rider_home_block[:12]
        LEFT JOIN ({stated_sql(warehouse.clean_weather)}) AS days ON days.obs_date = date_time::DATE
        LEFT JOIN weather ON weather.obs_date = days.obs_date
    """
    assert_matches_sql(
        warehouse.join_rides_with_context(spark, any_dir), any_dir, expected
    )


def published_types(data_dir: str) -> list[tuple]:
    """Return (table, column, type) tuples from the reference SQL of the clean and joined tables."""
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "DATE": "timestamp"}
    jobs = {
        name: getattr(warehouse, f"clean_{name}", warehouse.join_rides)
        for name in PUBLISHED_TABLES
    }
    return [
        (name, column, spark_types.get(sql_type, sql_type.lower()))
        for name, job in jobs.items()
        for column, sql_type, *_ in query_rows(data_dir, f"DESCRIBE {stated_sql(job)}")
    ]


def test_catalog_lists_every_column_with_counts_and_type(spark, filled_dir):
    catalog_df = warehouse.publish_catalog(spark, filled_dir)
    source_queries = {name: f"FROM {name}" for name in PUBLISHED_TABLES}
    expected = []
    for name, sql in (
        source_queries | {"joined": stated_sql(warehouse.join_rides)}
    ).items():
        table = query(filled_dir, sql).rename(columns={"sex": "gender"})
        if name == "rides":
            cleaned = query(filled_dir, stated_sql(warehouse.clean_rides))
            table = table.assign(date_time=cleaned.date_time, service=cleaned.service)
        expected += [
            (name, column, len(table), non_null_count)
            for column, non_null_count in table.count().items()
        ]

    assert_rows_equal(catalog_df.drop("data_type"), expected)
    assert_rows_equal(
        catalog_df.select("table_name", "column_name", "data_type"),
        published_types(filled_dir),
    )


def test_rebuild_after_interrupted_run_removes_stale_data(
    spark, sample_dir, awkward_dir, tmp_path
):
    root = tmp_path.as_uri()
    database = Database(spark, "rebuilt")
    warehouse.rebuild_warehouse(spark, sample_dir, root, database.name)
    database.save("left_over", spark.range(1))
    database.drop_table("joined")
    # Simulate a corrupt part file left by an interrupted write.
    (tmp_path / "clean/rides/part-cut.parquet").write_text("made up, and not Parquet")

    sizes_df = warehouse.rebuild_warehouse(spark, awkward_dir, root, database.name)
    assert_matches_sql(sizes_df, awkward_dir, stated_sql(warehouse.rebuild_warehouse))
    assert database.tables() == PUBLISHED_TABLES
    assert spark.catalog.currentDatabase() == "default"


def test_export_requires_overwrite_to_replace_existing_targets(
    spark, awkward_dir, tmp_path
):
    def export(**options):
        return warehouse.export_riders(
            spark, awkward_dir, str(tmp_path), database="out", **options
        )

    row_count = export().count()
    assert list(tmp_path.glob("riders_tsv_bzip2/*.bz2"))
    with pytest.raises(FileExistsError, match="already exists"):
        export()
    assert export(overwrite=True).count() == row_count


def test_rejected_or_default_export_leaves_tables_unchanged(
    spark, awkward_dir, empty_dir, tmp_path
):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    rider_count = (
        warehouse.export_riders(
            spark, awkward_dir, str(first_dir), database="shared"
        ).count()
        // 6
    )
    with pytest.raises(FileExistsError, match="shared.riders"):
        warehouse.export_riders(spark, empty_dir, str(second_dir), database="shared")
    assert not second_dir.exists()
    for _ in range(2):
        assert warehouse.export_riders(spark, empty_dir, database="shared").isEmpty()
    assert Database(spark, "shared").read("riders").count() == rider_count


@pytest.mark.parametrize("files", [1, 4])
def test_rows_are_globally_sorted_across_part_files(
    spark, awkward_dir, tmp_path, files
):
    def read_ids(path: Path) -> list[tuple]:
        with path.open(newline="") as csv_file:
            return [(fields[0],) for fields in csv.reader(csv_file)]

    warehouse.sort_rides(spark, awkward_dir, str(tmp_path), files)
    part_files = sorted(tmp_path.glob("sorted_rides/part-*"))
    expected_sql = (
        f"SELECT ride_id FROM ({stated_sql(warehouse.sort_rides)}) ORDER BY position"
    )
    assert len(part_files) == files
    assert [row for path in part_files for row in read_ids(path)] == query_rows(
        awkward_dir, expected_sql
    )


def test_large_sorted_files_are_built_from_small_sort_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sort_partition_sizes = []
    original_write = FileFormat.write

    def spy_write(file_format, df, *args):
        if "Sort" in df._jdf.queryExecution().optimizedPlan().toString():
            sort_partition_sizes.extend(df.rdd.glom().map(len).collect())
        original_write(file_format, df, *args)

    monkeypatch.setattr(FileFormat, "write", spy_write)
    monkeypatch.setattr(sorted_files, "ROWS_PER_SORT", 20)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        warehouse.sort_rides(spark, awkward_dir, str(tmp_path), files=2)
    part_files = sorted(tmp_path.glob("sorted_rides/part-*"))
    lines = [
        line
        for path in part_files
        for line in path.read_text().splitlines(keepends=True)
    ]
    expected_sql = (
        f"SELECT ride_id FROM ({stated_sql(warehouse.sort_rides)}) ORDER BY position"
    )
    assert len(part_files) == 2
    assert [(fields[0],) for fields in csv.reader(lines)] == query_rows(
        awkward_dir, expected_sql
    )
    assert max(sort_partition_sizes) <= 30


@pytest.mark.parametrize("one_row_per_line", [False, True])
def test_raw_file_is_splittable_only_with_one_row_per_line(
    spark, sample_dir, tmp_path, one_row_per_line
):
    target = Warehouse(spark, str(tmp_path), one_row_per_line)
    target.land("riders", raw_table(spark, sample_dir, "riders").coalesce(1))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        cleaned_df = target.clean("riders")
    assert (len(cleaned_df.inputFiles()) > 1) == one_row_per_line
    assert_matches_sql(cleaned_df, sample_dir, stated_sql(warehouse.clean_riders))


def test_rebuild_compresses_every_layer(spark, awkward_dir, tmp_path):
    warehouse.rebuild_warehouse(spark, awkward_dir, str(tmp_path), "compressed")
    assert {path.suffix for path in tmp_path.glob("raw/*/part-*")} == {".gz"}
    for layer in ("clean", "joined", "catalog"):
        footers = map(pq.read_metadata, (tmp_path / layer).rglob("part-*"))
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}
