"""Profile the keys, columns and schemas of the raw tables before downstream use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.concurrency import map_concurrently
from farelane.operators.columns import schema_to_dataframe, union_with_label
from farelane.operators.profiling import audit_key, column_profile, numeric_value_counts
from farelane.operators.quantiles import summarize
from farelane.sources.catalog import register_views
from farelane.sources.files import CSV_WITH_HEADER
from farelane.sources.tables import raw_table
from farelane.workspace import job_folder, subfolder

MAIN_TABLES = ("rides", "drivers", "riders")
CANDIDATE_KEYS = {
    "rides": ["id"],
    "drivers": ["id"],
    "riders": ["id"],
    "demographics": ["block_group"],
    "weather": ["obs_date"],
    "ride_reviews": ["ride_id"],
    "ride_routes": ["ride_id", "step_id"],
}

# Validation patterns for types that Spark infers leniently (e.g. it parses "1d" as a number).
_TYPE_PATTERNS = {
    "double": r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    "date": r"^\d{4}-\d\d-\d\d\z",
    "timestamp": r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d",
}


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's candidate key for nulls and duplicates.

    The tables remain registered as temporary views so that issues can be investigated in SQL.
    """
    register_views({name: raw_table(spark, data_dir, name) for name in CANDIDATE_KEYS})
    audits = {
        name: audit_key(spark.table(name), key) for name, key in CANDIDATE_KEYS.items()
    }
    return union_with_label(audits, "table_name")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and distinct values in every column of the main raw tables.

    Counts are exact and use the raw values: case and whitespace are significant, and null counts
    as one distinct value.
    """
    profiles = {
        name: column_profile(raw_table(spark, data_dir, name)) for name in MAIN_TABLES
    }
    return union_with_label(profiles, "table_name")


def summarize_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, quartiles and spread of every numeric column in the main raw tables.

    Use as a first check on a new export: it reveals flag values above 1 and outlier coordinates.
    """
    counts = {
        name: numeric_value_counts(raw_table(spark, data_dir, name))
        for name in MAIN_TABLES
    }
    return summarize(
        union_with_label(counts, "table_name"),
        "value",
        "rows",
        by=["table_name", "column_name"],
    )


def infer_raw_schemas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the column types inferred when the main tables are read from CSV without a schema.

    Shows why explicit schemas are needed: codes are inferred as numbers, and a single malformed
    timestamp makes the whole column fall back to string.
    """
    output_dir = output or job_folder(spark, "infer_raw_schemas", data_dir)

    def infer_schema(name: str) -> DataFrame:
        csv_path = subfolder(output_dir, "raw", name)
        CSV_WITH_HEADER.write(
            raw_table(spark, data_dir, name), csv_path, mode="overwrite"
        )
        return infer_column_types(spark, csv_path)

    return union_with_label(
        dict(zip(MAIN_TABLES, map_concurrently(spark, infer_schema, MAIN_TABLES))),
        "table_name",
    )


def infer_column_types(spark: SparkSession, csv_path: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in a CSV directory.

    The reader infers types in one pass. A second pass counts rows and validates value formats.
    """
    inferred_df = CSV_WITH_HEADER.with_options(inferSchema=True).read(spark, csv_path)

    def resolve_type(name: str, dtype: str) -> Column:
        dtype = "double" if dtype.startswith("decimal") else dtype
        if dtype not in _TYPE_PATTERNS:
            return F.lit(dtype)
        return F.when(
            F.bool_and(F.col(name).rlike(_TYPE_PATTERNS[dtype])), dtype
        ).otherwise("string")

    type_exprs = [resolve_type(name, dtype) for name, dtype in inferred_df.dtypes]
    row_count, *dtypes = (
        CSV_WITH_HEADER.read(spark, csv_path).agg(F.count("*"), *type_exprs).first()
    )
    return schema_to_dataframe(inferred_df).select(
        "column_name",
        "position",
        F.element_at(F.lit(dtypes), F.col("position")).alias("inferred_type"),
        F.lit(row_count).cast("bigint").alias("row_count"),
    )
