"""SparkSession builder with configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Token lists are several times larger in memory than on disk, which affects broadcast join size estimates.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Token rows are small but explode into many keys, so even small shuffles benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # AQE regenerates the plan description on every update, and a detailed one takes longer than a small stage.
    "spark.sql.ui.explainMode": "simple",
    # With isolation, each stream gets its own class loader, which executors query for every generated class.
    "spark.sql.artifact.isolation.enabled": "false",
    # A micro-batch uses more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of each column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "nearkin",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings affect only performance, never results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
