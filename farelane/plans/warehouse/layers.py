"""The warehouse's three storage layers: raw files, clean tables and joined tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.parsing import block_prefix
from farelane.operators.columns import prefix_columns
from farelane.operators.joins import (
    HotKeys,
    join_details,
    find_hot_keys,
    join_dimensions,
    get_shuffle_join_keys,
)
from farelane.sources.files import PARQUET, store
from farelane.sources.schemas import RAW_FORMATS, RAW_SCHEMAS
from farelane.sources.tables import clean
from farelane.workspace import subfolder

JOIN_SOURCE_TABLES = ("rides", "drivers", "riders", "ride_reviews")
# Each ride is stored five times, three of them in wide tables, so higher compression is worth it.
COMPRESSION = "zstd"

_TABLE_FORMAT = PARQUET.with_options(compression=COMPRESSION)
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _find_hot_person_keys(
    rides: DataFrame, reviews: DataFrame, join_keys: list[str]
) -> dict[str, HotKeys]:
    """Find driver and rider keys skewed by many rides or a heavily reviewed ride, without a join."""
    hot_keys = find_hot_keys(rides, join_keys)
    if join_keys and (
        hot_ride_keys := find_hot_keys(reviews, ["ride_id"]).get("ride_id")
    ):
        hot_rides = rides.filter(hot_ride_keys.matched()).select(join_keys).collect()
        for key in join_keys:
            existing = hot_keys.get(key, HotKeys(key))
            hot_keys[key] = existing.including(
                [ride[key] for ride in hot_rides], hot_ride_keys.salts
            )
    return hot_keys


def denormalize_rides(
    rides: DataFrame, drivers: DataFrame, riders: DataFrame, ride_reviews: DataFrame
) -> DataFrame:
    """Join rides to drivers, riders and reviews, one row per review, keeping unmatched rides.

    The narrowest table is joined first and the widest last to minimize shuffle size.
    """
    rides = rides.withColumnRenamed("id", "ride_id")
    drivers = prefix_columns(
        drivers, "driver_", keep=lambda name: name.startswith("vehicle_")
    )
    riders = prefix_columns(riders, "rider_")
    rides_with_reviews = join_details(
        rides, ride_reviews, "ride_id", spread_by=["review"]
    )
    dimensions = {"rider_id": riders, "driver_id": drivers}
    hot_keys = _find_hot_person_keys(
        rides, ride_reviews, get_shuffle_join_keys(dimensions)
    )
    joined = join_dimensions(
        rides_with_reviews, dimensions, ["ride_id", "review"], hot_keys
    )
    columns = [
        "ride_id",
        "rider_id",
        *rides.columns,
        *drivers.columns,
        *riders.columns,
        "review",
    ]
    return joined.select(*dict.fromkeys(columns))


def with_income_and_weather(
    joined: DataFrame, demographics: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add median income for the driver's and rider's home block groups, and ride-date weather."""
    incomes = demographics.select("block_group", "median_income")
    join_keys = {
        "driver_block_group": block_prefix(F.col("driver_home_block")),
        "rider_block_group": block_prefix(F.col("rider_home_block")),
        "obs_date": F.to_date("date_time"),
    }
    dimensions = {
        "driver_block_group": prefix_columns(incomes, "driver_"),
        "rider_block_group": prefix_columns(incomes, "rider_"),
        "obs_date": weather.drop("station_id"),
    }
    return join_dimensions(
        joined.withColumns(join_keys), dimensions, spread_by=["ride_id"]
    ).drop(*join_keys)


@dataclass(frozen=True)
class Warehouse:
    """The warehouse layers under a storage root.

    Each step reads the previous layer and overwrites only its own folder, so an interrupted load
    is safe to rerun. Set ``one_row_per_line`` if the raw files have no multiline fields, which
    lets Spark split a large file across tasks.
    """

    spark: SparkSession
    root: str
    one_row_per_line: bool = False

    def folder(self, layer: str, name: str) -> str:
        """Return the path of a dataset in the "raw", "clean" or "joined" layer."""
        return subfolder(self.root, layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table from the clean or joined layer."""
        return self.spark.read.parquet(self.folder(layer, name))

    def land(self, name: str, raw_df: DataFrame) -> None:
        """Write a table to the raw layer as delimited files in its source's export format.

        Files are gzipped unless ``one_row_per_line`` is set; multiline files can't be split anyway.
        """
        file_format = RAW_FORMATS[name].with_options(
            **({} if self.one_row_per_line else _FAST_GZIP_OPTIONS)
        )
        file_format.write(raw_df, self.folder("raw", name), mode="overwrite")

    def clean(self, name: str, raw_df: DataFrame | None = None) -> DataFrame:
        """Write a clean table from its raw files, or from ``raw_df`` if provided."""
        if raw_df is None:
            file_format = RAW_FORMATS[name].with_options(
                multiLine=not self.one_row_per_line
            )
            raw_df = file_format.read(
                self.spark, self.folder("raw", name), RAW_SCHEMAS[name]
            )
        return store(clean(raw_df), self.folder("clean", name), _TABLE_FORMAT)

    def join(self) -> DataFrame:
        """Write the "joined" table from the clean layer."""
        joined = denormalize_rides(
            *(self.read("clean", name) for name in JOIN_SOURCE_TABLES)
        )
        return store(joined, self.folder("joined", "joined"), _TABLE_FORMAT)

    def join_all(self) -> DataFrame:
        """Write "joined_all" from the stored "joined" table to avoid recomputing its joins."""
        dimensions = (self.read("clean", name) for name in ("demographics", "weather"))
        joined_all = with_income_and_weather(self.read("joined", "joined"), *dimensions)
        return store(joined_all, self.folder("joined", "joined_all"), _TABLE_FORMAT)
