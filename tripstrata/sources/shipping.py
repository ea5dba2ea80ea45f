"""Distribute this package to the executors for the few jobs that use Python workers."""

import io
import zipfile
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from uuid import uuid4

from pyspark.sql import SparkSession

from tripstrata.sources.scratch import new_workspace
from tripstrata.sources.storage import Storage, join


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so Python workers can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, files("tripstrata"), "tripstrata")
    zip_path = join(new_workspace(spark), f"tripstrata-{uuid4().hex}.zip")
    Storage(spark, zip_path).write_bytes(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
