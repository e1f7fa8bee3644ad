"""Tests for the prediction service and model monitoring, using synthetic valid and malformed request bodies."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.models.features import FEATURES
from rentscope.models.fitting import predict
from rentscope.models.registry import ModelRegistry
from rentscope.operators.requests import accepted_records, check_requests, request_body
from rentscope.plans.datasets.tables import build_training_splits
from rentscope.plans.monitoring.daily import (
    daily_monitoring_run,
    monitor_and_retrain,
    score_monitoring_batches,
)
from rentscope.plans.monitoring.reports import monitor_metric_rows
from rentscope.plans.serving.requests import (
    batch_predict_rent,
    rent_quotes,
    validate_requests,
)
from rentscope.plans.serving.versions import check_versions
from rentscope.plans.training.daily import train_and_register_model
from rentscope.sources.tables import read_table
from rentscope.streaming.predictions import stream_predict_requests
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    create_df,
    rmse,
    stopped_before_publishing,
    write_tables,
)

VALID_REQUEST_BODY = '{"bedrooms": 2, "bathrooms": "1", "longitude": -1, "latitude": 5.2e1, "walk_score": 33.333, "note": []}'
RECORD_COUNTS = {
    ("predict", VALID_REQUEST_BODY): 1,
    ("batch_predict", f"[{VALID_REQUEST_BODY}, {VALID_REQUEST_BODY}]"): 2,
    ("batch_predict", " [] "): 0,
    ("walk_score", '{"longitude": 500, "latitude": "-0.5"}'): 1,
    ("category", '{"category": "Cheap", "bedrooms": "many"}'): 1,
}
INVALID_REQUESTS = [
    *(
        ("predict", VALID_REQUEST_BODY.replace(": 2", f": {invalid_value}"))
        for invalid_value in (
            "null",
            "true",
            "[2]",
            '""',
            '"two"',
            "NaN",
            '"NaN"',
            "1e999",
        )
    ),
    *(
        ("predict", body)
        for body in (
            None,
            "",
            "null",
            f"[{VALID_REQUEST_BODY}]",
            f"{VALID_REQUEST_BODY},{VALID_REQUEST_BODY}",
            f"{VALID_REQUEST_BODY} x",
            VALID_REQUEST_BODY[:-1],
            VALID_REQUEST_BODY.title(),
        )
    ),
    *(
        ("batch_predict", f"[{VALID_REQUEST_BODY}, {entry}]")
        for entry in (
            "{}",
            "null",
            "5",
            f"[{VALID_REQUEST_BODY}]",
            f"5, {VALID_REQUEST_BODY}",
            "",
        )
    ),
    ("batch_predict", VALID_REQUEST_BODY),
    ("walk_score", '{"longitude": 1}'),
    ("category", '{"category": "cheap"}'),
    ("Predict", VALID_REQUEST_BODY),
]


def make_api_requests(payloads):
    base_request = {"received_at": datetime(2024, 1, 1, tzinfo=UTC)}
    return [
        base_request | {"request_id": request_id, "endpoint": endpoint, "body": body}
        for request_id, (endpoint, body) in enumerate(payloads)
    ]


def test_validation_splits_accepted_and_rejected_requests(spark, tmp_path, output_dir):
    payloads = [*RECORD_COUNTS, *INVALID_REQUESTS]
    input_dir = write_tables(
        tmp_path / "in", api_requests=make_api_requests(payloads) * 2
    )
    for _ in range(2):
        results = sorted(validate_requests(spark, input_dir, output_dir).collect())
        actual = {
            payload: (row.is_valid, row.record_count)
            for payload, row in zip(payloads, results, strict=True)
        }
        assert actual == {
            payload: (payload in RECORD_COUNTS, RECORD_COUNTS.get(payload, 0))
            for payload in payloads
        }
    accepted_df = spark.read.parquet(f"{output_dir}/accepted_records.parquet")
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_requests.parquet")
    assert accepted_df.where("request_id = 0").select(*FEATURES).collect() == [
        (2, 1, -1, 52, 33.333)
    ]
    assert [
        (row.endpoint, row.body) for row in sorted(rejected_df.collect()) if row.reason
    ] == INVALID_REQUESTS


def test_features_round_trip_through_request_body(spark):
    features_df = create_df(
        spark,
        ", ".join(f"{name} double" for name in FEATURES),
        [(0.0, 1.0, -1e-7, 155 / 3, 100.05)],
    )
    requests_df = features_df.select(
        lit(1), lit(DEFAULT_RUN_TIME), lit("predict"), request_body()
    )
    validated_df = check_requests(
        requests_df.toDF("request_id", "received_at", "endpoint", "body")
    )
    assert (
        accepted_records(validated_df).select(*FEATURES).collect()
        == features_df.collect()
    )


def test_streaming_predictions_match_batch_after_restart(
    spark, sample_tables, trained_dir
):
    batch_df = batch_predict_rent(spark, sample_tables, trained_dir)
    validation_pdf = run_reference_query(sample_tables, "validate_requests").to_pandas()
    assert (
        batch_df.dropna().count()
        == validation_pdf[
            validation_pdf.endpoint.str.endswith("predict")
        ].record_count.sum()
    )
    avg_rent_by_bedrooms = dict(
        batch_df.groupBy("bedrooms").avg("prediction").collect()
    )
    assert avg_rent_by_bedrooms[3] > avg_rent_by_bedrooms[1]

    with stopped_before_publishing("answers.parquet", "predictions-00000001"):
        stream_predict_requests(spark, sample_tables, trained_dir)
    streamed_df = stream_predict_requests(spark, sample_tables, trained_dir).drop(
        "received_at"
    )
    assert_rows_equal(streamed_df, batch_df.select(*streamed_df.columns))


def test_quotes_use_computed_walk_score_when_available(spark, tmp_path, trained_dir):
    payloads = [
        ("predict", VALID_REQUEST_BODY),
        ("predict", VALID_REQUEST_BODY.replace("5.2e1", "520")),
        ("batch_predict", f"[{VALID_REQUEST_BODY}]"),
    ]
    cafe = {
        "feature_id": 1,
        "region_file": "r",
        "amenity": "cafe",
        "geom_type": "Point",
        "coords": [(-1.0, 52.0)],
    }
    input_dir = write_tables(
        tmp_path, api_requests=make_api_requests(payloads), map_features=[cafe]
    )
    quotes = sorted(rent_quotes(spark, input_dir, trained_dir).collect())
    assert [quote.walk_score for quote in quotes] == [8.34, 33.333]

    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = create_df(
        spark, schema, [(2, 1, -1, 52, 8.34), (2, 1, -1, 520, 33.333)]
    )
    expected_rents = [
        row.prediction
        for row in predict(
            ModelRegistry(spark, input_dir, trained_dir).load_model(), features_df
        ).collect()
    ]
    assert [quote[2:] for quote in quotes] == [
        (rent, f"£{rent / 12:,.2f} per month") for rent in expected_rents
    ]


def test_monitoring_scores_current_and_reference_data_and_stores_metrics_once(
    spark, sample_tables, trained_dir, tmp_path
):
    with stopped_before_publishing("model_metrics.parquet", "batch=00000001"):
        daily_monitoring_run(spark, sample_tables, trained_dir)
    scored_df = score_monitoring_batches(spark, sample_tables, trained_dir)
    current_df, reference_df = (
        scored_df.where(col("side") == side) for side in ("current", "reference")
    )
    latest_batch = run_reference_query(sample_tables, "latest_batch")
    test_df = build_training_splits(spark, sample_tables, trained_dir).where(
        "split = 'test'"
    )
    for side_df, source in (
        (current_df, latest_batch),
        (reference_df, test_df.select(latest_batch.column_names)),
    ):
        assert_rows_equal(
            side_df.withColumnRenamed("target", "price").select(
                latest_batch.column_names
            ),
            source,
        )
    scored_pdf = scored_df.toPandas()
    assert (
        scored_pdf.prediction.isna() == scored_pdf[list(FEATURES)].isna().any(axis=1)
    ).all()
    complete_pdf = scored_pdf[scored_pdf.side == "reference"].dropna()
    assert (
        rmse(complete_pdf.prediction, complete_pdf.target)
        <= 0.65 * complete_pdf.target.std()
    )

    prediction_rows = [
        row | {"run_at": DEFAULT_RUN_TIME, "row_no": row["record_id"]}
        for row in scored_df.toArrow().to_pylist()
    ]
    expected = run_reference_query(
        write_tables(tmp_path, rent_predictions=prediction_rows), "monitor_metric_rows"
    )
    for _ in range(2):
        metrics_df = daily_monitoring_run(spark, sample_tables, trained_dir)
        assert_rows_equal(metrics_df.select(expected.column_names), expected)
    count_before, count_after = (
        read_table(spark, directory, "model_metrics").count()
        for directory in (sample_tables, trained_dir)
    )
    assert count_after == count_before + 26

    metrics_by_name = {row.metric_name: row for row in metrics_df.collect()}
    drift_detected = (
        metrics_by_name["dataset_drift_binary"].metric_status
        or metrics_by_name["target_drift_detected"].metric_status
    )
    assert {row.retrain for row in metrics_by_name.values()} == {
        drift_detected or metrics_by_name["current_r2"].metric_value < 0.805
    }


def test_monitoring_returns_no_metrics_without_new_listings(
    spark, sample_tables, trained_dir
):
    assert (
        daily_monitoring_run(
            spark, sample_tables, trained_dir, DEFAULT_RUN_TIME + timedelta(days=400)
        ).count()
        == 0
    )


def test_metric_history_append_is_idempotent(spark, tiny_tables, output_dir):
    expected = run_reference_query(tiny_tables, "monitor_metric_rows")
    existing_df = read_table(spark, tiny_tables, "model_metrics")
    for _ in range(2):
        assert_rows_equal(monitor_metric_rows(spark, tiny_tables, output_dir), expected)
        assert (
            read_table(spark, output_dir, "model_metrics").count()
            == existing_df.count() + expected.num_rows
        )


def test_retrains_only_when_rents_drift(spark, tmp_path, output_dir):
    def run_monitoring(day, rents_per_bedroom):
        """Run monitoring on 300 synthetic listings per day, each priced at that day's rate per bedroom."""
        listings = [
            {
                "record_id": i,
                "id": i,
                "bedrooms": i % 3 + 1,
                "bathrooms": 1,
                "location": {"latitude": 52.0, "longitude": -1.0},
                "price": {"amount": rents_per_bedroom[i // 300] * (i % 3 + 1)},
                "extraction_timestamp": (
                    DEFAULT_RUN_TIME + timedelta(days=i // 300)
                ).timestamp(),
            }
            for i in range(300 * len(rents_per_bedroom))
        ]
        base_score = {"score_id": 1, "scores": {"walk_score": 50.0}}
        scores = [
            base_score
            | {
                "id": listing["id"],
                "processing_timestamp": listing["extraction_timestamp"],
            }
            for listing in listings
        ]
        input_dir = write_tables(
            tmp_path / str(day), listings=listings, walk_scores=scores
        )
        result = monitor_and_retrain(
            spark, input_dir, output_dir, DEFAULT_RUN_TIME + timedelta(days=day)
        ).first()
        return result[1:]

    assert run_monitoring(0, [5_000]) == ("", 1, 1, False)
    assert run_monitoring(1, [5_000, 5_000]) == ("", 1, 1, False)
    for _ in range(2):
        assert run_monitoring(2, [5_000, 5_000, 9_000]) == (
            "low_r2,target_drift",
            1,
            2,
            True,
        )


def test_alert_triggers_retraining_even_if_model_has_same_run_time(spark, tiny_tables):
    result = monitor_and_retrain(spark, tiny_tables).first()
    assert (
        result.reasons
        and result.retrained
        and result.served_version == result.monitored_version + 1
    )


def test_model_version_reproduces_training_run_predictions_on_test_split(
    spark, sample_tables, trained_dir
):
    expected_df = train_and_register_model(spark, sample_tables, trained_dir).where(
        "split = 'test'"
    )
    actual_df = check_versions(spark, trained_dir, records_per_request=20)
    common_columns = ("model_version", "record_id", "price", "prediction")
    assert_rows_equal(
        actual_df.select(*common_columns), expected_df.select(*common_columns)
    )
    pdf = actual_df.toPandas()
    assert (pdf.residual == pdf.price - pdf.prediction).all() and tuple(
        json.loads(pdf.request_body[0])
    ) == FEATURES
    assert pdf.test_rmse.tolist() == pytest.approx(
        [rmse(pdf.prediction, pdf.price)] * len(pdf)
    )


@pytest.mark.parametrize(
    ("version", "problem"),
    [(1, "has no version 1"), (2, "is missing"), ("latest", "version 3")],
)
def test_unknown_or_missing_model_version_raises(spark, tmp_path, version, problem):
    runs = [
        {
            "run_id": str(model_version),
            "model_name": "rent-forest",
            "model_version": model_version,
        }
        for model_version in (2, 3)
    ]
    with pytest.raises(LookupError, match=problem):
        check_versions(spark, write_tables(tmp_path, model_runs=runs), [version])
