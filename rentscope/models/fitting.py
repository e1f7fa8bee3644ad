"""Training and inference for MLlib rent models. Every model is a pipeline that accepts raw feature columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnan, stddev_pop, struct, when

from rentscope.functions.basics import alias_columns, all_of
from rentscope.models.features import FEATURES, TARGET
from rentscope.operators.quality import performance
from rentscope.operators.ranking import with_row_numbers
from rentscope.scratch import materialise

# Up to this many rows are fitted in one task; n times as many rows use sqrt(n) tasks.
_MIN_ROWS_PER_TASK = 2_000

# Soft cap on the task count, exceeded only to keep each task within the row limit.
_AMPLE_TASKS, _MOST_ROWS_PER_TASK = 12, 400_000

# Above this row count, optimising the data layout before training is worth the cost.
LARGE_TABLE_ROWS = 100_000

# Trees up to this depth are fast to traverse and small enough to send to every task.
_SHORT_WAY = 10


class TreeParams(NamedTuple):
    """Tree hyperparameters: maximum depth, maximum bins per feature and minimum rows per leaf.

    A coordinate bin should not span several towns, so a larger region needs more bins and deeper trees.
    """

    max_depth: int
    max_bins: int
    min_leaf: int


FOREST_PARAMS = TreeParams(max_depth=10, max_bins=64, min_leaf=5)
BOOSTED_PARAMS = TreeParams(max_depth=5, max_bins=128, min_leaf=10)


@dataclass(frozen=True)
class TrainingData:
    """Dataset splits with no missing feature or target values. ``key`` is the unique key column."""

    rows: DataFrame
    key: str
    train_count: int
    train_mean: float

    @classmethod
    def of(cls, splits: DataFrame, key: str = "record_id") -> "TrainingData":
        """Drop incomplete rows and materialise the result, since every fit reads it."""
        complete_df = materialise(splits.dropna(subset=[*FEATURES, TARGET]))
        count, mean = (
            complete_df.filter(col("split") == "train")
            .agg(F.count("*"), avg(TARGET))
            .first()
        )
        if not count:
            raise ValueError("no complete rows are left to train on")
        return cls(complete_df, key, count, mean)

    def part(self, split: str) -> DataFrame:
        """Return the rows of one split, in no particular order."""
        return self.rows.filter(col("split") == split)

    @cached_property
    def train(self) -> DataFrame:
        """The training split, partitioned deterministically for reproducible fits."""
        return repartition_deterministically(
            self.part("train"), [self.key], self.train_count
        )

    @property
    def val(self) -> DataFrame:
        """The validation split."""
        return self.part("val")


def build_linear_regression() -> LinearRegression:
    """Build an ordinary least squares regressor with an intercept, solved in one pass using the normal equations."""
    return LinearRegression(
        labelCol=TARGET, solver="normal", regParam=0.0, tol=1e-12, maxIter=1_000
    )


def forest(
    seed: int, num_trees: int = 100, shape: TreeParams = FOREST_PARAMS
) -> RandomForestRegressor:
    """Build a random forest regressor that trains each tree on a bootstrap sample.

    Every split considers all features. With feature subsampling, MLlib would stop splitting wherever the sampled
    features happen to be constant, as the coordinates and walk score are for flats in the same building.

    Node ids are cached only for deep forests. With 100 trees the cache costs 400 bytes per row and is rebuilt on every
    pass, while traversing a shallow tree from the root is almost as fast.
    """
    return RandomForestRegressor(
        labelCol=TARGET,
        numTrees=num_trees,
        maxDepth=shape.max_depth,
        maxBins=shape.max_bins,
        minInstancesPerNode=shape.min_leaf,
        featureSubsetStrategy="all",
        cacheNodeIds=shape.max_depth > _SHORT_WAY,
        seed=seed,
    )


def build_gbt_regressor(
    seed: int,
    num_rounds: int = 100,
    shape: TreeParams = BOOSTED_PARAMS,
    learning_rate: float = 0.15,
) -> GBTRegressor:
    """Build a gradient-boosted tree regressor with squared error loss."""
    return GBTRegressor(
        labelCol=TARGET,
        maxIter=num_rounds,
        maxDepth=shape.max_depth,
        maxBins=shape.max_bins,
        minInstancesPerNode=shape.min_leaf,
        stepSize=learning_rate,
        seed=seed,
    )


def build_assembler(input_cols: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles the input columns into a feature vector."""
    return VectorAssembler(inputCols=list(input_cols), outputCol="features")


def fit(
    train_df: DataFrame,
    input_cols: Sequence[str],
    regressor: Estimator,
    preprocessors: Sequence[Transformer] = (),
) -> PipelineModel:
    """Fit a regression pipeline on ``input_cols``, which may be derived by the ``preprocessors`` stages."""
    return Pipeline(
        stages=[*preprocessors, build_assembler(input_cols), regressor]
    ).fit(train_df)


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Partition and sort rows based only on their contents, since MLlib samples by partition and row position.

    Large tables are range-partitioned into equal-sized groups of similar homes. Each task's rows then reach few nodes
    per tree, so most of its histograms stay empty and compress well, and the active ones stay in the CPU cache.
    """
    if num_rows <= LARGE_TABLE_ROWS:
        return repartition_by_key_hash(df, keys, num_rows)
    numbered_df = materialise(
        with_row_numbers(
            df, [], ["bedrooms", F.round("longitude", 1), "latitude", *keys]
        )
    )
    num_partitions = get_num_partitions(num_rows)
    partition_id = ((col("nth") - 1) * num_partitions / num_rows).cast("int")
    return (
        numbered_df.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("nth")
        .select(*df.columns)
    )


def repartition_by_key_hash(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Hash-partition by ``keys`` and sort within each partition. ``num_rows`` determines the partition count."""
    return df.repartition(get_num_partitions(num_rows), *keys).sortWithinPartitions(
        *keys
    )


def get_num_partitions(num_rows: int) -> int:
    """Return the partition count for a fit. It is kept low as tree learners shuffle one histogram per task and node."""
    preferred_partitions = min(
        math.ceil(math.sqrt(num_rows / _MIN_ROWS_PER_TASK)), _AMPLE_TASKS
    )
    return max(preferred_partitions, math.ceil(num_rows / _MOST_ROWS_PER_TASK), 1)


def build_standardiser(train_df: DataFrame, features: Sequence[str]) -> SQLTransformer:
    """Build a stage that adds ``z_<feature>`` z-scores using the training mean and population standard deviation.

    MLlib's own scaler uses the sample standard deviation and zeroes any feature that is constant in the training data.
    """
    stats = (
        array(
            avg(name), when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0)
        )
        for name in features
    )
    z_score_exprs = (
        f"({name} - {mean!r}D) / {stddev!r}D AS z_{name}"
        for name, (mean, stddev) in zip(features, train_df.agg(*stats).first())
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(z_score_exprs)} FROM __THIS__"
    )


def predict(
    model: PipelineModel,
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    output_col: str = "prediction",
) -> DataFrame:
    """Add the predicted yearly rent as ``output_col``. It is null for rows with a missing feature."""
    input_df = df.withColumn("sent", struct(*df.columns))
    is_complete = all_of(
        ~isnan(value) & value.isNotNull()
        for value in (col("sent")[name] for name in features)
    )
    predictions = model.transform(input_df.fillna(0, list(features)))
    return predictions.select(
        "sent.*", when(is_complete, col("prediction")).alias(output_col)
    )


def evaluate(model: PipelineModel, df: DataFrame) -> Row:
    """Evaluate the model on ``df``, returning ``row_count``, ``rmse``, ``r2`` and mean error metrics."""
    metrics = performance(col("prediction"), col(TARGET))
    return model.transform(df).agg(*alias_columns(metrics)).first()
