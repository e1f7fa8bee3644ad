"""Descriptive statistics. Each operator profiles all requested columns together instead of scanning once per column."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    covar_pop,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rentscope.functions.basics import stack_rows
from rentscope.operators.keyed import lookup
from rentscope.operators.quantiles import exact_quantiles, grouped_quantiles
from rentscope.operators.ranking import with_row_numbers
from rentscope.operators.series import fill_gaps
from rentscope.scratch import materialise
from rentscope.sources.tables import create_literal_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def count_nulls(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the null and non-null values of each field. Fields may be nested paths."""
    counts = df.agg(
        count("*").alias("total"), array(*map(count, fields)).alias("filled")
    )
    non_null_counts = col("filled")
    return counts.select(
        stack_rows(
            {
                "field_name": field,
                "null_count": col("total") - non_null_counts[i],
                "filled_count": non_null_counts[i],
            }
            for i, field in enumerate(fields)
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    quartiles = exact_quantiles(df, columns, list(QUARTILES.values()))

    def summarise_column(column: str) -> Column:
        value = col(column).cast("double")
        return struct(
            lit(column).alias("column_name"),
            count(value).alias("value_count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            *(
                lit(quartile).cast("double").alias(name)
                for name, quartile in zip(QUARTILES, quartiles[column])
            ),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(summarise_column, columns)).alias("summaries")).select(
        inline("summaries")
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in one pass. Each is an observed value, with relative rank error at most 1/``accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = df.agg(
        *(
            struct(
                count(name).alias("size"),
                percentile_approx(name, probabilities, accuracy).alias("at"),
            ).alias(name)
            for name in columns
        )
    )
    return sketches.select(
        stack_rows(
            {
                "column_name": name,
                "pct": percentile,
                "value_count": col(name)["size"],
                "estimate": col(name)["at"][i].cast("double"),
            }
            for name in columns
            for i, percentile in enumerate(percentiles)
        )
    )


def approx_distinct_counts(
    df: DataFrame, group_key: str, column: str, precision: int = 14
) -> DataFrame:
    """Compute an exact ``row_count`` and estimated ``distinct_count`` per group, plus a grand total (``is_total``).

    The estimates come from HyperLogLog sketches, whose standard error is below 1% at the default precision.
    """
    sketch = hll_sketch_agg(column, precision).alias("sketch")
    groups = df.groupBy(group_key).agg(
        count("*").alias("row_count"), sketch, lit(False).alias("is_total")
    )
    total = groups.agg(
        lit(None), zeroifnull(F.sum("row_count")), hll_union_agg("sketch"), lit(True)
    )
    return (
        groups.union(total)
        .withColumn("distinct_count", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def compute_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count values in ``bins`` equal-width bins per column, keeping empty bins. The last bin includes the maximum."""
    min_max = df.agg(
        *(array(F.min(name), F.max(name)).cast("array<double>") for name in columns)
    ).first()
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in zip(columns, min_max)
        if low is not None
    }
    edges = [
        {
            "column_name": name,
            "bin_no": bin_no,
            "bin_low": low + (high - low) * bin_no / bins,
            "bin_high": low + (high - low) * (bin_no + 1) / bins,
        }
        for name, (low, high) in ranges.items()
        for bin_no in range(bins)
    ]

    def assign_bin(name: str) -> Column:
        low, high = ranges.get(name, (0.0, 1.0))
        index = floor((col(name) - low) * bins / (high - low))
        return when(index >= bins, bins - 1).otherwise(index).cast("int")

    binned = df.select(
        stack_rows(
            {"column_name": name, "bin_no": assign_bin(name)} for name in columns
        )
    )
    counts = binned.groupBy("column_name", "bin_no").agg(count("*").alias("row_count"))
    all_bins = create_literal_df(
        df.sparkSession,
        edges,
        "column_name string, bin_no int, bin_low double, bin_high double",
    )
    return all_bins.join(counts, ["column_name", "bin_no"], "left").fillna(
        {"row_count": 0}
    )


def compute_fixed_width_histograms(
    df: DataFrame, bin_widths: Mapping[str, int]
) -> DataFrame:
    """Count values in bins aligned to multiples of each column's bin width, from the first to last non-empty bin."""
    binned = df.select(
        stack_rows(
            {"column_name": name, "width": width, "step": floor(col(name) / width)}
            for name, width in bin_widths.items()
        )
    )
    counts = fill_gaps(
        binned.groupBy("column_name", "width", "step").count(),
        "step",
        ["column_name", "width"],
    )
    return counts.select(
        "column_name",
        (col("step") * col("width")).alias("bin_low"),
        zeroifnull("count").alias("row_count"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values, cast to string, and rank them by descending frequency as ``nth``."""
    values = df.unpivot(
        [],
        [col(name).cast("string").alias(name) for name in columns],
        "column_name",
        "value_text",
    )
    counts = (
        values.dropna()
        .groupBy("column_name", "value_text")
        .agg(count("*").alias("row_count"))
    )
    ranked = with_row_numbers(
        counts, ["column_name"], [desc("row_count"), "value_text"]
    )
    return ranked.select(*counts.columns, col("nth").cast("int"))


def compute_box_plot_stats(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute each group's min, max, exact quartiles, whiskers (within 1.5 * IQR) and outlier count."""
    values = df.select(*keys, col(column).alias("value")).dropna()
    counts = materialise(
        values.groupBy(*keys, "value").agg(count("*").alias("row_count"))
    )
    value = col("value")
    fence_offset = 1.5 * (col("q75") - col("q25"))
    within_fences = value.between(col("q25") - fence_offset, col("q75") + fence_offset)
    return (
        lookup(
            counts,
            materialise(grouped_quantiles(counts, keys, QUARTILES)),
            keys,
            salt_by="value",
        )
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(value).alias("min_value"),
            F.min(when(within_fences, value)).alias("whisker_low"),
            F.max(when(within_fences, value)).alias("whisker_high"),
            F.max(value).alias("max_value"),
            F.sum(when(within_fences, 0).otherwise(col("row_count"))).alias(
                "outlier_count"
            ),
        )
    )


def fit_linear_regressions(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the least-squares fit and Pearson correlation of each (x, y) column pair, skipping incomplete rows."""
    points = df.select(
        stack_rows(
            {"pair": i, "x": col(x).cast("double"), "y": col(y).cast("double")}
            for i, (x, y) in enumerate(column_pairs)
        )
    )
    # Compare min and max to detect a constant column, since its computed variance may not be exactly 0.
    x_stddev, y_stddev = (
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in "xy"
    )
    slope = try_divide(covar_pop("x", "y"), x_stddev * x_stddev)
    fitted = (
        points.dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
            try_divide(covar_pop("x", "y"), x_stddev * y_stddev).alias("correlation"),
        )
    )
    pair_names = [
        {"pair": i, "x_name": x, "y_name": y} for i, (x, y) in enumerate(column_pairs)
    ]
    pairs_df = create_literal_df(
        df.sparkSession, pair_names, "pair int, x_name string, y_name string"
    )
    correlation = col("correlation")
    return (
        pairs_df.join(fitted, "pair", "left")
        .withColumn(
            "correlation",
            when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation),
        )
        .fillna({"pair_count": 0})
        .drop("pair")
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, using pairwise-complete rows."""
    x, y = col("x_name"), col("y_name")
    symmetric_pairs = array(
        *(struct(a.alias("column_a"), b.alias("column_b")) for a, b in ((x, y), (y, x)))
    )
    upper_triangle = fit_linear_regressions(
        df, list(combinations_with_replacement(columns, 2))
    )
    return upper_triangle.select(
        inline(array_distinct(symmetric_pairs)), "pair_count", "correlation"
    )
