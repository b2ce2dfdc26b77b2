"""Command-line interface for ``purser``."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from purser import catalog
from purser.operators.forest import ForestSettings
from purser.operators.model import SurvivalModel
from purser.plans import stages
from purser.reporting import print_report, print_table
from purser.session import start_session
from purser.sources.manifests import read_manifest, read_manifests
from purser.sources.tables import table_path
from purser.sources.versions import publish_table

_PATH_ARGUMENT_HELP = {
    "train": "labelled CSV file or folder",
    "test": "CSV file or folder to score",
    "model": "the 'model' folder of a batch",
    "data": "folder of NAME.parquet tables",
    "output": "folder for all results",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate, so the process exits with a non-zero status."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _run_batch(arguments: argparse.Namespace) -> None:
    """Generate a report, a saved model and a submission from the train and test CSV manifests."""
    settings = {
        field.name: getattr(arguments, field.name) for field in fields(ForestSettings)
    }
    manifests = read_manifests(
        start_session(), arguments.train, arguments.test, by_heading=True
    )
    stages.run_batch(manifests, arguments.output, ForestSettings(**settings))


def _run_scoring(arguments: argparse.Namespace) -> None:
    """Score a CSV manifest with a saved model and write a submission."""
    spark = start_session()
    passengers_df = read_manifest(spark, arguments.test, "test", by_heading=True)
    stages.submit(
        SurvivalModel.load(spark, arguments.model), passengers_df, arguments.output
    )


def _convert_manifests(arguments: argparse.Namespace) -> None:
    """Convert the train and test CSV manifests to Parquet input tables. Fails if a table exists."""
    manifests = read_manifests(
        start_session(), arguments.train, arguments.test, by_heading=True
    )
    for dataset, passengers_df in manifests._asdict().items():
        passengers_df.write.parquet(table_path(arguments.data, f"passengers_{dataset}"))


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a single job on a directory of input tables."""
    job = catalog.get_all_jobs()[arguments.job]
    output_dir = arguments.output
    job_kwargs = {"output_dir": output_dir} if catalog.writes_output(job) else {}
    result_df = job(start_session(), arguments.data, **job_kwargs)
    if output_dir:
        result_df = publish_table(result_df, f"{output_dir}/results/{arguments.job}")
    print_table(arguments.job, result_df, arguments.rows)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    jobs = catalog.get_all_jobs()
    width = max(map(len, jobs))
    print_report(
        "\n".join(
            f"{name:{width}}  {catalog.get_job_description(job)}"
            for name, job in jobs.items()
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "purser", description="Passenger manifest analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg in path_args:
            subparser.add_argument(
                f"--{arg}", required=True, help=_PATH_ARGUMENT_HELP[arg]
            )
        return subparser

    batch_parser = add_command("batch", _run_batch, "train", "test", "output")
    for field in fields(ForestSettings):
        flag = f"--{field.name.replace('_', '-')}"
        batch_parser.add_argument(
            flag, type=int, default=field.default, help="default: %(default)s"
        )
    add_command("score", _run_scoring, "model", "test", "output")
    add_command("convert", _convert_manifests, "train", "test", "data")
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job, "data")
    run_parser.add_argument(
        "job", choices=catalog.get_all_jobs(), metavar="JOB", help="see 'jobs'"
    )
    run_parser.add_argument("--output", help=_PATH_ARGUMENT_HELP["output"])
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser
