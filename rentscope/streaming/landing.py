"""Helpers for streaming from landing directories and replaying stored tables through them."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    format_string,
    lit,
    min_by,
    percentile_approx,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentscope.functions.basics import sum_columns
from rentscope.scratch import materialise, short_lived
from rentscope.session import SHUFFLE_PARTITIONS_KEY, is_local
from rentscope.sources import files, schemas
from rentscope.sources.store import Store
from rentscope.sources.tables import read_table

DEFAULT_DELIVERIES = 3

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For each table, the column whose values increase in arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "listings": "record_id",
    "listing_edits": "edit_id",
    "crawl_responses": "response_id",
    "api_requests": "request_id",
    "rent_predictions": "row_no",
}


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream Parquet files from a landing directory and its subdirectories, using the table's schema."""
    return (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


def stream_stored_ids(store: Store, output_dir: str, name: str) -> DataFrame:
    """Stream the ids that other writers added to a store, so they can be loaded into the named stream's state.

    Each store batch is delivered on the first start after it was written, so micro-batches never scan the store.
    """
    spark = store.spark
    stream_dir = f"{output_dir}/streams/{name}"
    delivered_markers = set(files.list_names(spark, f"{stream_dir}/known_batches"))
    batch_paths = {
        ".".join(path.split("/")[-2:]): path
        for path in store.batches()
        if f"=stream-{name}-" not in path
    }
    files.make_dir(spark, f"{stream_dir}/known_ids")
    if pending_markers := batch_paths.keys() - delivered_markers:
        ids_df = store.read_batches(
            [batch_paths[marker] for marker in pending_markers]
        ).select("id")
        files.publish_atomically(
            spark, f"{stream_dir}/known_ids/{uuid4().hex}", ids_df.write.parquet
        )
        for marker in pending_markers:
            files.make_dir(spark, f"{stream_dir}/known_batches/{marker}")
    return (
        spark.readStream.schema("id bigint")
        .option("recursiveFileLookup", True)
        .parquet(f"{stream_dir}/known_ids")
    )


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the ``batch_time`` column for ``is_first_arrival``. Spark checkpoints it, so it is stable across retries."""
    return stream_df.withColumn("batch_time", current_timestamp())


def is_first_arrival(condition: Column) -> Column:
    """Return an aggregate that is true in the micro-batch containing a group's first row matching ``condition``."""
    return F.min(when(condition, col("batch_time"))).eqNullSafe(F.max("batch_time"))


def keep_first_arrivals(stream_df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Emit one row per key: the row with the lowest ``order_col`` in the first micro-batch containing that key.

    Uses an aggregation because ``dropDuplicates`` would keep an arbitrary row from that batch and shuffle all rows of
    a hot key to one task.
    """
    agg_exprs = (
        min_by(name, order_col).alias(name) for name in stream_df.columns if name != key
    )
    agg_df = (
        with_batch_time(stream_df)
        .groupBy(key)
        .agg(*agg_exprs, is_first_arrival(lit(True)).alias("is_new"))
    )
    return agg_df.filter("is_new").select(*stream_df.columns)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep an arbitrary row per key. State holds only keys, which suits rows too large for the state store.

    Duplicates are first dropped within each input partition, so a hot key's rows do not all go to one task.
    """
    deduped_df = stream_df.withColumn(
        "partition_no", spark_partition_id()
    ).dropDuplicates([key, "partition_no"])
    return deduped_df.dropDuplicates([key]).drop("partition_no")


def each_batch(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    handler: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``handler`` with each micro-batch and a label stable across retries.

    The batch is materialised exactly once, so state is updated even if ``handler`` skips an already processed batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(batch_df.sparkSession):
            handler(materialise(batch_df), f"{name}-{batch_id:08d}")

    checkpoint = f"{output_dir}/streams/{name}/checkpoint"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with RocksDB state, so each batch accesses only its own keys. Session config takes precedence.

    In local mode the state has one partition per core. Adaptive query execution cannot coalesce state partitions, and
    each of Spark's default 200 would write files on every batch.
    """
    num_cores = spark.sparkContext.defaultParallelism
    defaults = _STATE_STORE_CONF | (
        {SHUFFLE_PARTITIONS_KEY: num_cores} if is_local(spark) else {}
    )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class TableReplay:
    """Backfills a streaming job by delivering a stored table to a landing directory in arrival order.

    Pass ``columns`` to deliver only the columns that the job reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        table: str,
        work_dir: str,
        columns: Sequence[str] = ("*",),
    ):
        self._rows = read_table(spark, input_dir, table).select(*columns)
        self._order = _ARRIVAL_ORDER_COLUMNS[table]
        self._pending = f"{work_dir}/pending"
        self._landing = f"{work_dir}/landing"
        files.make_dir(spark, self._landing)
        self.stream = read_landing_stream(spark, self._landing, table)

    def run(
        self, writer: DataStreamWriter, num_deliveries: int = DEFAULT_DELIVERIES
    ) -> None:
        """Run a writer of ``stream`` from its checkpoint after each delivery, simulating scheduled runs.

        An interrupted replay first processes the files that already landed, then resumes the remaining deliveries.
        """
        spark = self._rows.sparkSession
        writer = writer.trigger(availableNow=True)
        files.publish_atomically(
            spark,
            self._pending,
            lambda staging_dir: self._cut(staging_dir, num_deliveries),
        )
        if files.list_names(spark, self._landing):
            start(spark, writer).awaitTermination()
        for delivery in files.list_names(spark, self._pending):
            files.rename(
                spark, f"{self._pending}/{delivery}", f"{self._landing}/{delivery}"
            )
            start(spark, writer).awaitTermination()

    def _cut(self, path: str, num_deliveries: int) -> None:
        quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        bounds = (
            self._rows.select(self._order)
            .distinct()
            .agg(percentile_approx(self._order, quantiles))
            .first()[0]
            or []
        )
        bucket = sum_columns(
            [lit(0), *((col(self._order) > bound).cast("int") for bound in bounds[:-1])]
        )
        self._rows.withColumn(
            "delivery", format_string("%06d", bucket)
        ).write.partitionBy("delivery").parquet(path)
