"""Streaming job that serves prediction requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.models.fitting import predict
from rentscope.operators.requests import (
    PREDICTION_ENDPOINTS,
    REJECTED_REQUESTS_SCHEMA,
    accepted_records,
    check_requests,
    rejected_requests,
)
from rentscope.plans.training.daily import ensure_serving_registry
from rentscope.scratch import resolve_output_dir
from rentscope.sources.store import Store
from rentscope.streaming.landing import (
    DEFAULT_DELIVERIES,
    TableReplay,
    each_batch,
    deduplicate_stream,
)

PREDICTIONS_SCHEMA = (
    "request_id bigint, record_no int, received_at timestamp, prediction double"
)


def prediction_writer(
    requests: DataFrame,
    input_dir: str,
    output_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataStreamWriter:
    """Deduplicate prediction requests by id, and append each result to ``answers`` or ``rejected_requests``.

    The serving model is loaded before the stream starts and is not reloaded until the stream is restarted.
    """
    spark = requests.sparkSession
    model = ensure_serving_registry(spark, input_dir, output_dir, run_time).load_model()
    prediction_store = Store(spark, output_dir, "answers", PREDICTIONS_SCHEMA)
    rejected_store = Store(
        spark, output_dir, "rejected_requests", REJECTED_REQUESTS_SCHEMA
    )

    def predict_batch(validated_df: DataFrame, batch_label: str) -> None:
        rejected_store.append_micro_batch(rejected_requests(validated_df), batch_label)
        prediction_store.append_micro_batch(
            predict(model, accepted_records(validated_df)), batch_label
        )

    deduplicated_df = deduplicate_stream(
        requests.filter(col("endpoint").isin(*PREDICTION_ENDPOINTS)), "request_id"
    )
    return each_batch(
        check_requests(deduplicated_df), output_dir, "predictions", predict_batch
    )


def stream_predict_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay ``api_requests`` through ``prediction_writer`` with the serving model, and return the predictions."""
    output_dir = resolve_output_dir(spark, output_dir)
    replay = TableReplay(
        spark, input_dir, "api_requests", f"{output_dir}/streams/predictions"
    )
    replay.run(
        prediction_writer(replay.stream, input_dir, output_dir, run_time), deliveries
    )
    return Store(spark, output_dir, "answers", PREDICTIONS_SCHEMA).read()
