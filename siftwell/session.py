"""SparkSession helpers with defaults tuned for this library. Any other classic session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # AQE regenerates the full plan description at every step, which is slow in the default explain mode.
    "spark.sql.ui.explainMode": "simple",
    # A job generates more classes than the default codegen cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream has its own session, so artifact isolation would make executors recompile all classes per stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("siftwell").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings`. File splits depend on the settings of the session that reads them."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the DataFrame to a clone of its session with `settings` applied, leaving other jobs unaffected."""
    return bind_to_session(df, clone_session(df.sparkSession, settings))


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return a DataFrame that executes the same logical plan in the given session."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )
