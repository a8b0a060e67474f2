"""SparkSession setup with defaults tuned for this library's jobs."""

import shutil
from collections.abc import Mapping
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile methods above this size, such as one that casts every match column.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHIP_LIBRARY_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors' Python workers, unless already shipped."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        is_shipped = any(
            path.endswith(f"/{package_dir.name}.zip") for path in sc.listFiles
        )
        if package_dir.is_dir() and not is_shipped:
            archive_base = (
                f"{SparkFiles.getRootDirectory()}/outgoing/{package_dir.name}"
            )
            sc.addPyFile(
                shutil.make_archive(
                    archive_base, "zip", package_dir.parent, package_dir.name
                )
            )
