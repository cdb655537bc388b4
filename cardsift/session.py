"""Spark session configuration. The defaults affect performance only, never results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # With rows of 37 to 59 columns, whole-stage codegen can exceed the JVM's 8,000-byte method
    # limit for JIT compilation. The stage then runs several times slower than without it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply defaults for config keys that are not already set and return the session."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def limit_codegen_fields(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable whole-stage codegen for operators with more than 30 columns.

    A full-width transaction scan generates one large method that the JVM is slow to optimize. That
    cost outweighs the benefit of codegen for a plain copy, but not for plans with many operators.
    """
    return override_conf(spark, "spark.sql.codegen.maxFields", "30")


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Target eight input splits per core, for work concentrated in a small part of the input."""
    num_splits = 8 * spark.sparkContext.defaultParallelism
    return override_conf(spark, "spark.sql.files.minPartitionNum", str(num_splits))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to two tasks per core instead of the default of one per path."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return override_conf(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(num_tasks),
    )


@contextmanager
def tune_small_file_reads(spark: SparkSession) -> Iterator[None]:
    """Balance input partitions when reading thousands of mostly small files.

    The default open cost adds 4 MB per file, which packs the few large files into one task.
    """
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    with (
        limit_listing_parallelism(spark),
        override_conf(spark, "spark.sql.files.openCostInBytes", "256k"),
        override_conf(spark, "spark.sql.files.minPartitionNum", str(num_partitions)),
    ):
        yield


def get_session(app_name: str = "cardsift") -> SparkSession:
    """Return a tuned session. Master, memory and shuffle partitions come from ``spark-submit``."""
    return apply_default_conf(SparkSession.builder.appName(app_name).getOrCreate())
