"""Distribute this package to Spark's Python workers and limit their memory usage."""

import ctypes
import io
import sys
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import SparkSession

from tippool.storage.files import Location
from tippool.storage.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        zip_location = Location(
            spark,
            f"{create_scratch_folder(spark, 'modules')}/{_PACKAGE_DIR.name}-modules.zip",
        )
        zip_location.write(buffer.getvalue())
        sc.addPyFile(zip_location.full_address())
        _shipped_app_ids.add(sc.applicationId)


def release_freed_memory() -> None:
    """Release freed memory to the operating system.

    Workers are reused, and their allocators would otherwise retain the peak memory of earlier
    steps, even while the worker is idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
