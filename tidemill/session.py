"""Spark session setup, including the settings that the library requires for correct results."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Stored timestamps have no time zone and are interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values set by the caller take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Coalesce the partitions of a cached micro-batch to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Limit Arrow batch size so that long strings sent to Python fit in memory alongside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# On a cluster, streaming state may exceed the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_CONFIGURED_SETTING = "spark.tidemill.prepared"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat their plans, so cache the generated code. With artifact
    # isolation enabled, each streaming query would get its own class loader and recompile everything.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tidemill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure an existing session for use with the library. Only the first call changes settings.

    The few Python functions that run inside tasks are pickled by value, so the package does not
    need to be installed on executors.
    """
    if spark.conf.get(_CONFIGURED_SETTING, None) is None:
        defaults = (
            DEFAULT_SETTINGS if is_local(spark) else DEFAULT_SETTINGS | CLUSTER_SETTINGS
        )
        unset_defaults = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        for name, value in {
            **unset_defaults,
            **REQUIRED_SETTINGS,
            _CONFIGURED_SETTING: "true",
        }.items():
            spark.conf.set(name, value)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
