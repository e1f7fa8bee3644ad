"""Run time helpers. Jobs never read the wall clock, so a retry reproduces the original run."""

from datetime import UTC, datetime

# Used when a job is given no run time. Schedulers pass their own.
DEFAULT_RUN_TIME = datetime(2024, 7, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def to_epoch_seconds(dt: datetime) -> float:
    """Convert a datetime to Unix epoch seconds, the timestamp format used by the stores."""
    return to_utc(dt).timestamp()


def format_run_timestamp(run_time: datetime) -> str:
    """The name of a run's folders and batches, such as ``2024-07-01-00-00-00``."""
    return to_utc(run_time).strftime("%Y-%m-%d-%H-%M-%S")
