"""Prediction service endpoints, each implemented as a batch job over ``api_requests``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, zeroifnull

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.functions.rent import quote_text
from rentscope.models.features import FEATURES, NUMERIC_FEATURES
from rentscope.models.fitting import predict
from rentscope.operators.requests import (
    PREDICTION_ENDPOINTS,
    REJECTED_REQUESTS_SCHEMA,
    accepted_records,
    check_requests,
    rejected_requests,
)
from rentscope.operators.walk_score import WalkScorer
from rentscope.plans.geography.pois import load_pois
from rentscope.plans.training.daily import ensure_serving_registry
from rentscope.scratch import materialise, resolve_output_dir
from rentscope.sources.runs import run_output_dir
from rentscope.sources.store import Store
from rentscope.sources.tables import publish_parquet, read_table


def validate_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route requests to ``accepted_records`` or ``rejected_requests``, and return each one's validation result."""
    output_dir = resolve_output_dir(spark, output_dir)
    validated = validate_and_quarantine(
        read_table(spark, input_dir, "api_requests"), output_dir
    )
    records = accepted_records(validated)
    Store(spark, output_dir, "accepted_records", records.schema).append_new(
        records, ["request_id"], "checked"
    )
    return validated.select(
        "request_id",
        "endpoint",
        col("reason").isNull().alias("is_valid"),
        zeroifnull(array_size("records")).alias("record_count"),
    )


def batch_predict_rent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the served model's annual rent prediction for each record of each valid prediction request."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = ensure_serving_registry(spark, input_dir, output_dir, run_time).load_model()
    records = _load_valid_records(
        spark, input_dir, output_dir, PREDICTION_ENDPOINTS
    ).select("request_id", "record_no", *FEATURES)
    return publish_parquet(
        predict(model, records), run_output_dir(output_dir, "answers", run_time)
    )


def walk_score_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the walk score at each valid request's coordinates, or null if they are out of range."""
    records = _load_valid_records(
        spark, input_dir, resolve_output_dir(spark, output_dir), ["walk_score"]
    )
    points = records.select("request_id", "longitude", "latitude")
    return (
        WalkScorer(load_pois(spark, input_dir))
        .score(points)
        .select(*points.columns, "walk_score")
    )


def rent_quotes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return a formatted monthly rent quote for each single-record prediction request.

    The walk score is computed from the coordinates, falling back to the request's value if it cannot be computed.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    model = ensure_serving_registry(spark, input_dir, output_dir, run_time).load_model()
    records = _load_valid_records(spark, input_dir, output_dir, ["predict"])
    features = records.select(
        "request_id", *NUMERIC_FEATURES, col("walk_score").alias("sent_score")
    )
    scored = WalkScorer(load_pois(spark, input_dir)).score(features)
    predictions = predict(
        model,
        scored.withColumn(
            "walk_score", coalesce(F.round("walk_score", 2), "sent_score")
        ),
    )
    quote_col = quote_text(col("prediction")).alias("quote_text")
    return predictions.select("request_id", "walk_score", "prediction", quote_col)


def validate_and_quarantine(requests: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate and validate requests, quarantining the invalid ones in ``rejected_requests``."""
    validated = materialise(check_requests(requests.distinct()))
    rejected_store = Store(
        requests.sparkSession, output_dir, "rejected_requests", REJECTED_REQUESTS_SCHEMA
    )
    rejected_store.append_new(rejected_requests(validated), ["request_id"], "checked")
    return validated


def _load_valid_records(
    spark: SparkSession, input_dir: str, output_dir: str, endpoints: Sequence[str]
) -> DataFrame:
    requests = read_table(spark, input_dir, "api_requests").filter(
        col("endpoint").isin(*endpoints)
    )
    return accepted_records(validate_and_quarantine(requests, output_dir))
