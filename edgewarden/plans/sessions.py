"""Cloned sessions for overriding SQL settings without changing the caller's session."""

from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_root_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone ``spark`` and apply SQL ``settings``. The clone shares the executors and the cache."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    _root_sessions[session] = get_root_session(spark)
    return session


def get_root_session(spark: SparkSession) -> SparkSession:
    """Return the original session if ``spark`` is a clone, or else ``spark`` itself."""
    return _root_sessions.get(spark, spark)


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to ``spark``, so that the query runs with that session's settings."""
    if rows.sparkSession is spark:
        return rows
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )
