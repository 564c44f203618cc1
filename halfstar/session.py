"""SparkSession setup tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative fits reuse the same generated code, so a larger cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Extra settings for short runs in local mode. First-touch page faults can be slow on a VM, so the
# JVM uses transparent huge pages and reuses a small young generation.
LOCAL_MODE_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -Xmn768m"
    ),
}


def get_session(
    name: str = "halfstar", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """The master, memory and `spark.checkpoint.dir` come from `spark-submit` or from `settings`."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
