"""Spark session configuration for text workloads. Operators never modify the caller's session."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.sources.files import make_unique_name

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ISOLATED_SESSION_CONF = {
    _MAX_BATCH_BYTES_KEY: "4m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def tune_for_texts(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default size assumes short rows.
    Call this once before using the operators; queries and pipeline stages already do so.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            _MAX_BATCH_BYTES_KEY, _ISOLATED_SESSION_CONF[_MAX_BATCH_BYTES_KEY]
        )
    return spark


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Clone the session for a job that materializes every step as a table.

    The new session cleans up shuffle files after each step and uses fixed Arrow batch limits.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | _ISOLATED_SESSION_CONF).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def moved_to(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind the query plan of ``df`` to ``spark``, another session in the same application."""
    view_name = make_unique_name("moved")
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
