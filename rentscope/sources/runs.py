"""Per-run output directories. Results recomputed on every run go to ``<output_dir>/<name>/<run_time>``."""

from datetime import datetime

from pyspark.sql import SparkSession

from rentscope.clock import format_run_timestamp
from rentscope.sources import files


def run_output_dir(output_dir: str, name: str, run_time: datetime) -> str:
    """Return the directory for a run's named output. Retries reuse it, and later runs do not overwrite it."""
    return f"{output_dir}/{name}/{format_run_timestamp(run_time)}"


def find_latest_run(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """Return the path of the latest completed run of the named output, or None if there is none."""
    run_timestamps = files.list_names(spark, f"{output_dir}/{name}")
    return f"{output_dir}/{name}/{run_timestamps[-1]}" if run_timestamps else None
