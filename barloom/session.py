"""SparkSession builder with the recommended settings for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Otherwise Spark may shuffle a salted join by the ticker alone, which undoes the salting.
    "spark.sql.requireAllClusterKeysForCoPartition": "true",
    # Large enough to keep 100 years of one ticker's bars in the in-memory window buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "262144",
    # The JVM won't JIT-compile larger methods, making them slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One micro-batch can generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("barloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
