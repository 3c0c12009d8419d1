"""Spark session creation and tuning. None of these settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

PERFORMANCE_DEFAULTS = {
    # The JVM does not JIT-compile methods over 8000 bytes. Whole-stage codegen produces a scoring method several
    # times that size, and scoring runs about eight times faster when Spark splits it up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimise skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached micro-batches based on their size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Additional defaults for sessions created by this library.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Jobs share most generated classes. Cache them under stable names so they are compiled and optimised only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # With per-session class loaders, every class lookup during compilation makes a network request.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the full query plan as text at every stage, and plans with an inlined model are large.
    "spark.sql.ui.explainMode": "simple",
}


def set_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = PERFORMANCE_DEFAULTS
) -> list[str]:
    """Apply defaults for config keys that are not set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def build_session(
    name: str = "ledgerscore", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with the web UI disabled unless enabled in ``settings``.

    The master is taken from ``settings`` or ``spark-submit`` and defaults to local.
    """
    startup_config = {**STARTUP_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(name).config(map=startup_config).getOrCreate()
    set_defaults(spark, {**PERFORMANCE_DEFAULTS, "spark.sql.session.timeZone": "UTC"})
    if spark.sparkContext.master.startswith("local"):
        set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark
