"""Let Python workers import this package where it is not installed."""

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    parent, name = os.path.split(PACKAGE_DIR)
    # Spark serves the archive from the driver, so a local folder will do.
    folder = os.path.realpath(tempfile.mkdtemp(prefix="package-"))
    context.addPyFile(shutil.make_archive(os.path.join(folder, name), "zip", parent, name))
    _shipped.add(context.applicationId)
