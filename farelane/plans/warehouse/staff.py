"""Enrich the staff table in the relational database with office addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.joins import join_dimensions
from farelane.sources.jdbc import RelationalDatabase, in_process_url
from farelane.sources.tables import raw_table

URL_SETTING = "spark.farelane.staff.url"
ENRICHED_TABLE = "scientists_enhanced"


def enrich_staff(database: RelationalDatabase) -> DataFrame:
    """Overwrite the enriched table with all staff joined to their offices, and read it back."""
    staff = database.read("data_scientists")
    offices = database.read("offices")
    enriched = join_dimensions(staff, {"office_id": offices}).drop("office_id")
    database.write(ENRICHED_TABLE, enriched, mode="overwrite")
    return database.read(ENRICHED_TABLE)


def enrich_staff_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load staff and offices into a relational database and write the enriched table there.

    The JDBC ``url`` defaults to the ``spark.farelane.staff.url`` setting. If neither is set, a
    local session uses an embedded database.

    This overwrites the ``data_scientists`` and ``offices`` tables. If they are already maintained
    in that database, call ``enrich_staff``, which only reads them.
    """
    url = url or spark.conf.get(URL_SETTING, None) or in_process_url(spark, "staff")
    database = RelationalDatabase(spark, url)
    for name in ("data_scientists", "offices"):
        database.write(name, raw_table(spark, data_dir, name), mode="overwrite")
    return enrich_staff(database)
