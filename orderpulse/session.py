"""Spark session configuration and tuning defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings, fixed at session startup: disable the UI and DataFrame debugging, and enlarge the codegen cache.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless the deployment overrides them.
TUNING_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle, and use a shuffled hash join when runtime sizes allow it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task hold one sketch per product before it falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Keep generated methods small enough for JIT compilation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "orderpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or fetch a session. Master, memory and ``spark.checkpoint.dir`` come from the deployment.

    The settings affect speed only: every job gives the same rows in any session.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in filter_unset_settings(spark, TUNING_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings that are not already set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
