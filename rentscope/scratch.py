"""Scratch space in the cluster's shared checkpoint directory, where results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rentscope.session import is_local
from rentscope.sources import files

_scoped_dirs: ContextVar[list[str]] = ContextVar("made_in_block")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    files.make_temp_dir(
        spark, temp_dir := f"{tempfile.gettempdir()}/rentscope-{uuid4().hex}"
    )
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application or the enclosing ``short_lived`` block exits."""
    path = f"{get_scratch_root(spark)}/rentscope-{uuid4().hex}"
    files.make_temp_dir(spark, path)
    _scoped_dirs.get([]).append(path)
    return path


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created within the block on exit, so they do not accumulate in streaming jobs."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in created_dirs:
            files.remove_temp_dir(spark, path)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory for a trial run."""
    return output_dir or create_scratch_dir(spark)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch Parquet table and reading it back.

    This truncates the lineage like a checkpoint. Downstream steps also get column pruning and accurate size
    statistics, which Spark uses to decide whether to broadcast one side of a join.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
