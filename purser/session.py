"""SparkSession builder with the configuration this library is tuned for. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Multi-pass jobs generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The JVM does not JIT-compile larger methods, and Spark's row-by-row fallback is faster than interpreted bytecode.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "purser", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts come from `conf` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
