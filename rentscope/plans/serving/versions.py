"""End-to-end validation of registered models through the serving path."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from rentscope.models.features import TARGET
from rentscope.models.fitting import predict
from rentscope.models.registry import LATEST_VERSION, RENT_MODEL_NAME, ModelRegistry
from rentscope.operators.datasets import TRAINING_SPLIT_SCHEMA
from rentscope.operators.requests import accepted_records, check_requests, request_body
from rentscope.scratch import materialise
from rentscope.session import run_concurrently
from rentscope.sources.csv_files import read_csv


def check_versions(
    spark: SparkSession,
    input_dir: str,
    versions: Sequence[int | str] = (LATEST_VERSION,),
    model_name: str = RENT_MODEL_NAME,
    records_per_request: int = 500,
) -> DataFrame:
    """Replay each model version's test split as batch requests, and return the predictions, residuals and RMSE.

    A version is a number or ``latest``, in any stage. Raises ``LookupError`` if it is unknown or its files are missing.
    """
    registry = ModelRegistry(spark, input_dir, input_dir)

    def evaluate(version_id: int | str) -> DataFrame:
        version = registry.saved_version(model_name, version_id)
        test_df = read_csv(spark, version.test_uri, TRAINING_SPLIT_SCHEMA).dropna()
        results = _predict_with_residuals(
            PipelineModel.load(version.model_path), test_df, records_per_request
        )
        return results.select(
            lit(version.model_version).cast("bigint").alias("model_version"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(evaluate, version_id) for version_id in versions)
        ),
    )


def _predict_with_residuals(
    model: PipelineModel, df: DataFrame, records_per_request: int
) -> DataFrame:
    row_count = df.count()
    request_id = pmod(
        xxhash64("record_id"), lit(math.ceil(row_count / records_per_request) or 1)
    )
    record = struct("record_id", request_body().alias("request_body"), TARGET)
    batches = df.groupBy(request_id.alias("request_id")).agg(
        sort_array(collect_list(record)).alias("sent")
    )
    requests = batches.select(
        "request_id",
        current_timestamp().alias("received_at"),
        lit("batch_predict").alias("endpoint"),
        concat(lit("["), array_join("sent.request_body", ","), lit("]")).alias("body"),
    )
    predictions = predict(model, accepted_records(check_requests(requests)))
    sent_records = batches.select(
        "request_id", posexplode("sent").alias("record_no", "record")
    )
    joined = sent_records.join(predictions, ["request_id", "record_no"], "full").select(
        "record.*", "prediction"
    )
    results = materialise(
        joined.withColumn("residual", col(TARGET) - col("prediction"))
    )

    joined_count, scored_count, rmse = results.agg(
        count("*"), count("residual"), sqrt(avg(F.pow("residual", 2)))
    ).first()
    if not joined_count == scored_count == row_count:
        raise RuntimeError(
            f"{row_count} records were sent, but {scored_count} of {joined_count} pairs have an answer"
        )
    return results.withColumn("test_rmse", lit(rmse).cast("double"))
