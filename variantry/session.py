"""SparkSession setup with defaults tuned for this library."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Histograms and summaries are small but compute-heavy; the default would coalesce them onto a few cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # This library adds no classes to the session, so task codegen needs no session-specific class loader.
        "spark.sql.artifact.isolation.enabled": "false",
        # One analysis compiles more than the default 100 classes, and streaming repeats it every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column expression takes longer than building it.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("variantry").config(
        map=defaults | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
