"""SparkSession factory with the default configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One run generates a few hundred classes, which every streaming micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the defaults.

    The jobs also work with any other session: results do not depend on time zone or ANSI mode.
    """
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("lakestage").config(map=options).getOrCreate()
