"""Distribute this package to executors for jobs whose tasks import it."""

import functools
import io
import threading
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gateclock.sources import files
from gateclock.sources.scratch import create_app_scoped_folder

_PACKAGE = Path(__file__).parent
_ship_lock = threading.Lock()


@functools.cache
def _ship_once(context: SparkContext) -> None:
    spark = SparkSession.active()
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(_PACKAGE.parent))
    zip_path = f"{create_app_scoped_folder(spark, 'code')}/{_PACKAGE.name}-sources.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(files.uri_of(spark, zip_path))


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later.

    This is a no-op if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    if _PACKAGE.is_dir():
        with _ship_lock:
            _ship_once(spark.sparkContext)
