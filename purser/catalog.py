"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from purser.plans import batch, features, fills, ingest, models, profiles, scores
from purser.streaming import jobs as streams

Job = Callable[..., DataFrame]

# Every public function in these modules is a job.
JOB_MODULES = (batch, ingest, profiles, fills, features, models, scores, streams)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in workflow order. Each job takes ``(spark, data_dir)``."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_output(job: Job) -> bool:
    """Return whether a job takes an ``output_dir`` for writing tables, models or files."""
    return "output_dir" in inspect.signature(job).parameters
