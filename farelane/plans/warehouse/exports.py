"""Exports for downstream tools: multiple storage formats, sorted files and sampled extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from farelane.concurrency import map_concurrently
from farelane.operators.columns import (
    cast_by_type,
    empty_as_null,
    cast_for_pandas,
    prefix_columns,
    union_with_label,
)
from farelane.operators.joins import join_dimensions
from farelane.operators.ranges import descending
from farelane.operators.ranking import with_position
from farelane.operators.sampling import sample
from farelane.sources.catalog import Database
from farelane.sources.files import CSV, FORMATS_BY_NAME, exists
from farelane.sources.schemas import TRIP_COORDINATES
from farelane.sources.sorted_files import write_sorted
from farelane.sources.tables import raw_table
from farelane.workspace import unique_folder_name, job_folder, subfolder

EXPORT_FORMATS = ("tsv", "tsv_bzip2", "json", "parquet", "orc", "table")


def export_all_formats(
    df: DataFrame,
    table_name: str,
    output_dir: str,
    database: Database,
    overwrite: bool = False,
) -> DataFrame:
    """Write ``df`` in five file formats and as a managed table; read each back, tagged by ``form``.

    Unless ``overwrite`` is set, raises ``FileExistsError`` before writing if any target exists.
    """
    paths = {
        fmt: subfolder(output_dir, f"{table_name}_{fmt}")
        for fmt in EXPORT_FORMATS
        if fmt != "table"
    }
    existing_targets = [
        path for path in paths.values() if exists(df.sparkSession, path)
    ]
    existing_targets += (
        [f"{database.name}.{table_name}"] if database.has(table_name) else []
    )
    if existing_targets and not overwrite:
        raise FileExistsError(
            f"{existing_targets[0]} already exists; ask to overwrite it"
        )
    mode = "overwrite" if overwrite else "error"

    def write_and_read_back(fmt: str) -> DataFrame:
        if fmt == "table":
            database.create(subfolder(output_dir, "catalog"))
            database.save(table_name, df, mode)
            return database.read(table_name)
        FORMATS_BY_NAME[fmt].write(df, paths[fmt], mode)
        return FORMATS_BY_NAME[fmt].read(df.sparkSession, paths[fmt], df.schema)

    reloaded_dfs = map_concurrently(
        df.sparkSession, write_and_read_back, EXPORT_FORMATS
    )
    return union_with_label(dict(zip(EXPORT_FORMATS, reloaded_dfs)), "form")


def export_riders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    database: str = "ride_exports",
) -> DataFrame:
    """Export riders in six storage formats and return the rows read back from each.

    The targets are the ``output/riders_<format>`` directories and ``riders`` in ``database``.
    They are replaced only if ``overwrite`` is set. Without ``output``, all six get unique names.
    """
    riders = raw_table(spark, data_dir, "riders")
    riders = riders.withColumnsRenamed({"start_date": "join_date", "sex": "gender"})
    riders = empty_as_null(cast_by_type(riders, {DecimalType: "double"}))
    output_dir = output or job_folder(spark, "export_riders", data_dir)
    table_name = "riders" if output else unique_folder_name("riders").replace("-", "_")
    return export_all_formats(
        riders, table_name, output_dir, Database(spark, database), overwrite
    )


def sort_rides(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 6
) -> DataFrame:
    """Write raw rides sorted by driver (descending) and time, and return each ride's position.

    The output is globally sorted across at most ``files`` files, in file name order. One task writes
    each file, but the sort is distributed over as many tasks as the table needs.
    """
    rides = raw_table(spark, data_dir, "rides").withColumnRenamed("id", "ride_id")
    sort_keys = [descending("driver_id"), "date_time", "ride_id"]
    output_path = subfolder(
        output or job_folder(spark, "sort_rides", data_dir), "sorted_rides"
    )
    write_sorted(rides, sort_keys, output_path, CSV, files)
    numbered_rides = with_position(
        rides.select("ride_id", "driver_id", "date_time"), sort_keys
    )
    return numbered_rides.select("ride_id", "position", "driver_id", "date_time")


def export_analysis_extract(
    spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = 12345
) -> DataFrame:
    """Sample rides, join driver attributes (excluding names) and cast to pandas-compatible types.

    Sampling depends only on the ride ID and the seed, so the extract is reproducible.
    """
    rides = raw_table(spark, data_dir, "rides").withColumnRenamed("id", "ride_id")
    rides = rides.select(
        "ride_id", "driver_id", "distance", "duration", *TRIP_COORDINATES
    )
    drivers = raw_table(spark, data_dir, "drivers")
    drivers = drivers.select("id", "birth_date", "start_date", "home_lat", "home_lon")
    sampled_rides = sample(rides, ["ride_id"], rate, seed)
    extract = join_dimensions(
        sampled_rides,
        {"driver_id": prefix_columns(drivers, "driver_")},
        spread_by=["ride_id"],
    )
    return cast_for_pandas(extract.drop("driver_id"))
