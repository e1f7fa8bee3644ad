"""SparkSession defaults and helpers for tuning parallelism."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Parquet is split into row groups of up to 128 MB. With less input per core than this, most cores may sit idle.
_MIN_BYTES_PER_CORE = 32 * 2**20

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("rentscope").config(
        map=_DEFAULT_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Does not trigger a job."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= broadcast_limit(df.sparkSession)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input that is large, or has at least one file per core, has enough splits and is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    needs_repartition = (
        input_bytes < num_cores * _MIN_BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> tuple:
    """Run independent steps in a thread pool so that straggler tasks in one step do not leave cores idle."""
    with ThreadPoolExecutor(max_workers or len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return tuple(future.result() for future in futures)
