"""Spark sessions tuned for the jobs. The jobs can also be started from any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

_APPLICATION_SETTINGS = {
    # A batch generates a few hundred classes. If the cache overflows, every batch recompiles them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes building a batch's plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_JOB_SETTINGS = {
    # Let AQE coalesce the shuffle partitions of small cached DataFrames.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # An isolated stream gets its own class loader, so it recompiles all its code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep state off-heap and checkpoint only each batch's changes.
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the job settings, some of which are fixed once a session exists."""
    return SparkSession.builder.appName(app_name).config(
        map=_APPLICATION_SETTINGS | _JOB_SETTINGS
    )


def create_job_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session based on `spark` with the streaming settings and `defaults` applied.

    The caller's session is never modified, since other jobs may share it. Its settings take
    precedence.
    """
    default_conf = {**_JOB_SETTINGS, **(defaults or {})}
    if all(spark.conf.get(key, None) is not None for key in default_conf):
        return spark
    session = spark.newSession()
    # Unlike `conf.set`, this also copies application-level settings overridden by a builder.
    sql_conf = session._jsparkSession.sessionState().conf()
    for key, value in {**default_conf, **spark.conf.getAll}.items():
        sql_conf.setConfString(key, value)
    return session
