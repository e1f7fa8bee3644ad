"""Command-line interface: one subcommand per scheduled job, ``run`` for any other job or report, and ``stream``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rentscope import plans
from rentscope.session import build_session
from rentscope.streaming import listings, predictions, totals
from rentscope.streaming.landing import read_landing_stream, start

Job = Callable[..., DataFrame]

# Maps each subcommand to its scheduled job.
SCHEDULED = {
    "ingest": "daily_ingest_and_score",
    "refresh": "daily_store_refresh",
    "extract": "dashboard_extract",
    "train": "train_and_register_model",
    "monitor": "daily_monitoring_run",
    "predict": "batch_predict_rent",
}

# Maps each stream to the source table in its landing directory and its writer factory.
STREAMS = {
    "ingest": ("crawl_responses", listings.ingest_writer),
    "scoring": ("listings", listings.scoring_writer),
    "edits": ("listing_edits", listings.edits_writer),
    "predictions": ("api_requests", predictions.prediction_writer),
    "new_listings": ("listings", totals.new_listings_writer),
    "model_quality": ("rent_predictions", totals.model_quality_writer),
    "crawl_health": ("crawl_responses", totals.crawl_health_writer),
}


def discover_jobs() -> dict[str, Job]:
    """Find public ``rentscope.plans`` functions that require only ``spark`` and ``input_dir`` and return a DataFrame."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, report or stream."""
    args = _build_parser().parse_args(argv)
    settings = {
        name: getattr(args, name) for name in ("input_dir", "output_dir", "run_time")
    }
    if args.command == "stream":
        _run_stream(build_session(), args.name, args.landing, args.every, settings)
    else:
        _run_job(build_session(), discover_jobs()[args.name], settings)


def _run_job(spark: SparkSession, job: Job, settings: dict) -> None:
    now = datetime.now(UTC).replace(microsecond=0)
    job_kwargs = _filter_kwargs(
        job, settings | {"run_time": settings["run_time"] or now}
    )
    result_df = job(spark, **job_kwargs)
    if settings["output_dir"] and "output_dir" not in job_kwargs:
        result_df.write.parquet(settings["output_dir"])
    else:
        result_df.show(30)


def _run_stream(
    spark: SparkSession, name: str, landing: str, every: str | None, settings: dict
) -> None:
    table, make_writer = STREAMS[name]
    writer = make_writer(
        read_landing_stream(spark, landing, table),
        **_filter_kwargs(make_writer, settings),
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    start(spark, writer.trigger(**trigger)).awaitTermination()


def _filter_kwargs(func: Callable, settings: dict) -> dict:
    parameters = inspect.signature(func).parameters
    return {
        name: value
        for name, value in settings.items()
        if name in parameters and value is not None
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "input_dir"] and signature.return_annotation is DataFrame
    )


def _build_parser() -> argparse.ArgumentParser:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    parser = argparse.ArgumentParser(
        prog="rentscope", description="Rental-listing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, needs_output: bool = True, **kwargs: object
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        command.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="the folder of tables to read",
        )
        command.add_argument(
            "--output",
            dest="output_dir",
            required=needs_output,
            help="the folder to write",
        )
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="ISO-8601, in UTC unless it names a zone; give a retry the same time (default: now)",
        )
        return command

    for command_name, name in SCHEDULED.items():
        add_command(command_name, summaries[name]).set_defaults(name=name)

    run_parser = add_command(
        "run",
        "Run any job or report by name. A report is shown, or written as Parquet to --output.",
        needs_output=False,
        epilog="\n".join(
            f"{name:30} {summary}" for name, summary in sorted(summaries.items())
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument(
        "name", choices=summaries, metavar="NAME", help="one of the names below"
    )

    stream = add_command(
        "stream", "Process the Parquet files that arrive in a landing folder."
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--landing", required=True, help="the folder to watch")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: stop when done)",
    )
    return parser
