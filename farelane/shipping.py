"""Make the library importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from farelane.sources.files import qualify_path, write_bytes
from farelane.workspace import application_folder, subfolder

_ARCHIVE = "farelane-modules.zip"
_SHIPPING_LOCK = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors through the shared folder, once per application.

    This is a no-op if the library was imported from an archive, since ``--py-files`` has already
    distributed it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            archive_path = qualify_path(
                spark, subfolder(application_folder(spark), _ARCHIVE)
            )
            write_bytes(spark, archive_path, _zip_package(package_dir))
            sc.addPyFile(archive_path)
