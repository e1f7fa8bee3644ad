"""Parquet tables with atomic batch commits and idempotent writes, so that jobs are safe to retry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from rentscope.operators.keyed import absent_from, get_next_key
from rentscope.operators.ranking import with_consecutive_keys
from rentscope.sources import files, schemas
from rentscope.sources.tables import (
    conform_to_schema,
    generation_path,
    list_generations,
    create_literal_df,
    read_parquet,
    read_table,
    table_path,
)

# Label of the initial batch copied from the input table.
COPIED_LABEL = "copied"

# Surrogate key column for each table that has one.
_KEY_COLUMNS = {"listings": "record_id", "walk_scores": "score_id"}
_KEY_BOUNDS_DIR = "_keys_below"


class Store:
    """A table laid out as ``<name>.parquet/generation=<number>/batch=<number>-<label>/``.

    Each batch is committed atomically and labelled with the run that wrote it. The latest generation is the current
    table: merging edits or compacting creates a new one and retains the older ones for jobs still reading them.
    ``read_table`` can read a store, so one job's output can be the next job's input. Only one writer may run at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str | StructType | None = None,
    ):
        self.spark = spark
        self.path = table_path(base_dir, name)
        self.schema = schemas.parsed(schema or schemas.TABLE_SCHEMAS[name]).toNullable()
        self._key = _KEY_COLUMNS.get(name)
        self._free_key: int | None = None

    @classmethod
    def copy_of(
        cls, spark: SparkSession, input_dir: str, output_dir: str, name: str
    ) -> "Store":
        """Open the store in ``output_dir``, seeding it from the input table on the first run if that table exists."""
        store = cls(spark, output_dir, name)
        if store._awaits_copy(input_dir, name):
            store.append(read_table(spark, input_dir, name), COPIED_LABEL)
        return store

    @classmethod
    def read_copy_of(
        cls, spark: SparkSession, input_dir: str, output_dir: str, name: str
    ) -> DataFrame:
        """Read the rows of ``copy_of`` without creating the copy, so that read-only jobs still see input updates."""
        store = cls(spark, output_dir, name)
        base_dir = (
            output_dir if output_dir != input_dir and store.batches() else input_dir
        )
        return (
            read_table(spark, base_dir, name)
            if files.exists(spark, table_path(base_dir, name))
            else store.read()
        )

    @property
    def generation(self) -> str:
        """Path of the current generation."""
        return self._generations()[-1]

    def batches(self) -> list[str]:
        """Return the batch paths in the current generation."""
        return self._batches_in(self.generation)

    def has_batch(self, label: str) -> bool:
        """Return whether any generation contains a batch with this label."""
        return bool(self._labelled(label))

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current generation or, if ``label`` is given, the batches with that label in all generations."""
        return (
            self.read_labelled().drop("label")
            if label is None
            else self.read_batches(self._labelled(label))
        )

    def read_labelled(self, replaced_by: str | None = None) -> DataFrame:
        """Read rows with their batch ``label`` from the current generation, or the one before batch ``replaced_by``."""
        generation = self.generation
        if replaced_by:
            generations = self._generations()
            generation = generations[
                generations.index(self._labelled(replaced_by)[0].rpartition("/")[0]) - 1
            ]
        schema = StructType([*self.schema, StructField("batch", StringType())])
        path_exists = files.exists(self.spark, generation)
        df = (
            read_parquet(self.spark, schema, generation)
            if path_exists
            else create_literal_df(self.spark, [], schema)
        )
        return df.withColumn("label", regexp_replace("batch", r"^\w+-", "")).drop(
            "batch"
        )

    def read_batches(self, batch_paths: Sequence[str]) -> DataFrame:
        """Read the given batch directories."""
        if not batch_paths:
            return create_literal_df(self.spark, [], self.schema)
        return read_parquet(self.spark, self.schema, *batch_paths)

    def key_above(self, df: DataFrame) -> int:
        """Return ``get_next_key`` for a DataFrame read from this table.

        If ``df`` still contains the last assigned key, predicate pushdown skips Parquet row groups of lower keys.
        """
        next_key = get_next_key(
            df.filter(col(self._key) >= self._next_key() - 1), self._key
        )
        return next_key if next_key > 1 else get_next_key(df, self._key)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch and read it back. Surrogate keys are assigned if ``df`` lacks the table's key column."""
        return self._publish(df, f"batch={len(self.batches()):08d}-{label}")

    def append_once(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch unless ``label`` already exists, and return the rows stored under that label."""
        return self.read(label) if self.has_batch(label) else self.append(df, label)

    def append_new(self, df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
        """Append and return the rows whose keys are not already in the table."""
        return self.append(
            absent_from(df, self.read(), keys) if self.batches() else df, label
        )

    def append_micro_batch(self, df: DataFrame, label: str) -> DataFrame:
        """Streaming variant of ``append_once``. The batch name depends only on the label, to avoid listing batches."""
        name = f"batch=stream-{label}"
        existing = [
            path
            for gen_dir in self._generations()
            if files.exists(self.spark, path := f"{gen_dir}/{name}")
        ]
        return self.read_batches(existing) if existing else self._publish(df, name)

    def replace_once(self, df: DataFrame, label: str) -> DataFrame:
        """Replace the table with ``df`` unless ``label`` already exists, and return the rows stored under it."""
        if self.has_batch(label) or not self.batches():
            return self.append_once(df, label)
        generation = generation_path(
            self.path, int(self.generation.rpartition("=")[2]) + 1
        )
        files.publish_atomically(
            self.spark,
            generation,
            lambda staging_dir: self._write(df, f"{staging_dir}/batch={0:08d}-{label}"),
        )
        return self.read(label)

    def _publish(self, df: DataFrame, name: str) -> DataFrame:
        batch_path = files.publish_atomically(
            self.spark,
            f"{self.generation}/{name}",
            lambda staging_dir: self._write(df, staging_dir),
        )
        return self.read_batches([batch_path])

    def _write(self, df: DataFrame, path: str) -> None:
        """Write a batch and, before it is published, record an exclusive upper bound on keys in its generation."""
        if self._key in df.columns:
            next_key = get_next_key(
                conform_to_schema(df, self.schema),
                self._key,
                lambda keyed_df: keyed_df.write.parquet(path),
            )
            self._free_key = max(self._next_key(), next_key)
        else:
            if self._key:
                df, self._free_key = with_consecutive_keys(
                    df, self._key, self._next_key()
                )
            conform_to_schema(df, self.schema).write.parquet(path)
        if self._key:
            files.make_dir(
                self.spark,
                f"{path.rpartition('/')[0]}/{_KEY_BOUNDS_DIR}/{self._free_key}",
            )

    def _next_key(self) -> int:
        key_bounds = (
            [self._free_key]
            if self._free_key
            else files.list_names(self.spark, f"{self.generation}/{_KEY_BOUNDS_DIR}")
        )
        return max(map(int, key_bounds), default=1)

    def _awaits_copy(self, input_dir: str, name: str) -> bool:
        return not self.batches() and files.exists(
            self.spark, table_path(input_dir, name)
        )

    def _generations(self) -> list[str]:
        generations = list_generations(self.spark, self.path)
        if not generations and files.list_names(self.spark, self.path):
            raise ValueError(
                f"{self.path} is a plain table, not a store; choose another output folder"
            )
        return generations or [generation_path(self.path, 0)]

    def _batches_in(self, generation: str) -> list[str]:
        return [
            f"{generation}/{name}" for name in files.list_names(self.spark, generation)
        ]

    def _labelled(self, label: str) -> list[str]:
        batch_paths = (
            path
            for generation in self._generations()
            for path in self._batches_in(generation)
        )
        return [
            path
            for path in batch_paths
            if path.rpartition("/")[2].partition("-")[2] == label
        ]
