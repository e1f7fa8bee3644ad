"""Deterministic splits and samples based on row keys and a seed, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rentscope.functions.basics import sum_columns
from rentscope.operators.quantiles import exact_quantiles
from rentscope.operators.ranking import with_row_numbers
from rentscope.session import get_shuffle_partitions

DEFAULT_SEED = 42


def deterministic_uniform(keys: Sequence[str], seed: int) -> Column:
    """Hash the keys and seed to a reproducible uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def random_split(
    df: DataFrame, keys: Sequence[str], val: float, test: float, seed: int
) -> DataFrame:
    """Add ``split``, assigning roughly the ``val`` and ``test`` fractions to those sets and the rest to ``train``."""
    rand = deterministic_uniform(keys, seed)
    return df.withColumn(
        "split",
        when(rand < test, "test").when(rand < test + val, "val").otherwise("train"),
    )


def sample(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement. Each task emits only its local top ``size`` rows."""
    return df.orderBy(deterministic_uniform(keys, seed), *keys).limit(size)


def quantile_edges(df: DataFrame, column: str, bins: int) -> list[float]:
    """Return the deduplicated edges of ``bins`` equal-frequency bins."""
    edges = exact_quantiles(df, [column], [i / bins for i in range(bins + 1)])[column]
    return sorted({edge for edge in edges if edge is not None})


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return a value's zero-based bin index. Bins are right-closed, and the first also includes its lower edge."""
    above_edge_flags = [(value > edge).cast("int") for edge in edges[1:-1]]
    return sum_columns([when(value.isNotNull(), 0), *above_edge_flags])


def shuffled(
    df: DataFrame, strata: Sequence[str], keys: Sequence[str], seed: int
) -> DataFrame:
    """Add a randomly ordered row number within each stratum as ``nth`` and the stratum size as ``nth_total``."""
    rand = deterministic_uniform(keys, seed)
    return with_row_numbers(
        df,
        strata,
        [rand, *keys],
        stretch=floor(rand * get_shuffle_partitions(df.sparkSession)),
    )


def stratified_split(
    df: DataFrame,
    strata: Sequence[str],
    keys: Sequence[str],
    test: float,
    val_of_rest: float,
    seed: int,
) -> DataFrame:
    """Add ``split``, matching the requested fractions to the nearest row within each stratum."""
    row_number = col("nth")
    stratum_size = col("nth_total")
    test_end = F.round(stratum_size * test)
    val_end = test_end + F.round((stratum_size - test_end) * val_of_rest)
    split = (
        when(row_number <= test_end, "test")
        .when(row_number <= val_end, "val")
        .otherwise("train")
    )
    return shuffled(df, strata, keys, seed).select(*df.columns, split.alias("split"))


def stratified_folds(
    df: DataFrame, strata: Sequence[str], keys: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Add ``fold``, assigning each stratum's rows round-robin in random order, starting from a random fold."""
    fold = pmod(
        col("nth") + floor(deterministic_uniform(strata, seed) * num_folds),
        lit(num_folds),
    ).cast("int")
    return shuffled(df, strata, keys, seed).select(*df.columns, fold.alias("fold"))
