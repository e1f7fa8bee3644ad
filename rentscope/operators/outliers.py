"""Filter outliers by quantile, fixed limit or z-score."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, try_divide, when

from rentscope.functions.basics import all_of
from rentscope.operators.quantiles import exact_quantiles

SIZE_COLUMNS = ("price", "bedrooms", "bathrooms")
OUTLIER_QUANTILE = 0.99

# Room counts and yearly rents at or above these limits are treated as data entry errors.
PLAUSIBILITY_LIMITS = {"bedrooms": 50, "bathrooms": 18, "price": 1_000_000}


def filter_by_quantile(
    df: DataFrame,
    columns: Sequence[str] = SIZE_COLUMNS,
    quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Keep rows where each of ``columns`` is non-null and at or below that column's exact quantile."""
    limits = exact_quantiles(df, columns, [quantile])
    return df.filter(
        all_of(col(column) <= lit(limit) for column, (limit,) in limits.items())
    )


def filter_below_limits(
    df: DataFrame, limits: Mapping[str, float] = PLAUSIBILITY_LIMITS
) -> DataFrame:
    """Keep rows where each column in ``limits`` is non-null and below its limit."""
    return df.filter(all_of(col(column) < limit for column, limit in limits.items()))


def filter_by_zscore(
    df: DataFrame, column: str = "price", max_zscore: float = 3.0
) -> DataFrame:
    """Keep rows within ``max_zscore`` population standard deviations of the mean, and add ``<column>_zscore``.

    Z-scores are undefined for a constant column, so all rows are dropped in that case.
    """
    value = col(column)
    mean, stddev = df.agg(
        avg(value), when(F.min(value) < F.max(value), stddev_pop(value))
    ).first()
    zscore = try_divide(value - lit(mean), lit(stddev).cast("double"))
    return df.withColumn(f"{column}_zscore", zscore).filter(F.abs(zscore) <= max_zscore)
