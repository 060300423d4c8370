"""What operators with Python steps need on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

#: Rows sent to a Python worker at a time. Texts can be long, so that Spark's own limit of 10,000 rows may not fit a worker's memory.
BATCH_ROWS = 1000

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_shipped: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Send this package to the executors once per application, and keep batches of texts small.

    A batch size that the session has set to another value than Spark's default stays.
    """
    if spark.conf.get(_BATCH_SETTING) == "10000":
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="ragline-"), "ragline.zip")  # stays: executors that join later fetch it too
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for here, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(here, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
