"""SparkSession factory with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a skewed
    # partition from adaptive query execution (AQE).
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash join to sort-merge join when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce cached micro-batches, which otherwise write one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A report or stream uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults.

    This helper is optional: every job produces the same result on an externally created session,
    and no job leaves the session's SQL configuration modified.
    """
    builder = SparkSession.builder.appName("tillroll")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
