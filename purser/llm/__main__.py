"""``python -m purser.llm JOB --data FOLDER``: run a corpus job, publish its result and print it."""

import argparse
from collections.abc import Sequence

from purser import catalog
from purser.llm import jobs
from purser.reporting import print_table
from purser.session import start_session
from purser.sources.versions import publish_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command. Exceptions propagate, so the process exits with a non-zero status."""
    jobs_by_name = catalog.get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        "python -m purser.llm",
        epilog="\n".join(
            f"{name}: {catalog.get_job_description(job)}"
            for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="JOB", help="one of those listed below"
    )
    parser.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    parser.add_argument("--output", required=True, help="folder for all results")
    arguments = parser.parse_args(argv)

    job = jobs_by_name[arguments.job]
    job_kwargs = {"output_dir": arguments.output} if catalog.writes_output(job) else {}
    result_df = job(start_session(), arguments.data, **job_kwargs)
    published_df = publish_table(
        result_df, f"{arguments.output}/results/{arguments.job}"
    )
    print_table(arguments.job, published_df.drop("text"))


if __name__ == "__main__":
    main()
