"""SparkSession builders and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code, since jobs repeat the same plans per fold, epoch and micro-batch.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Text processing mostly allocates short-lived objects, so GC works best with a small young
# generation. Transparent huge pages are used where supported.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xmn768m",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=256m",
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that leaves master, memory and partition counts to ``spark-submit``."""
    builder = SparkSession.builder.appName("callsift")
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    }
    return build_session({**local_settings, **(settings or {})})
