"""Write small input tables. Requires an active SparkSession to parse the DDL schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.sources.schemas import RAW_SCHEMAS


def degrees(value: float) -> Decimal:
    """Convert a coordinate to a Decimal with six decimal places, as stored in the tables."""
    return Decimal(f"{value:.6f}")


def write_tables(
    folder: Path, files: int = 1, **tables: Sequence[Mapping[str, object]]
) -> str:
    """Write each input table as ``files`` Parquet part files and return the folder path.

    Omitted tables are written empty, and omitted fields are null.
    """
    for name, ddl in RAW_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part_index in range(files):
            part = pa.Table.from_pylist(
                list(tables.get(name, ()))[part_index::files], schema
            )
            pq.write_table(part, table_dir / f"part-{part_index}.parquet")
    return str(folder)
