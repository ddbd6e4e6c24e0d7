"""SparkSession builder with default settings tuned for the shelfcast jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One store or department can hold a third of the rows, so split skewed join partitions even
    # when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Boosting runs one short job per tree, so Python worker communication latency matters.
    "spark.python.unix.domain.socket.enabled": "true",
    # The JVM does not JIT-compile methods above this size and would interpret them for every row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sales and prices compress so well that even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect only performance, not results."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
