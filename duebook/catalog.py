"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook import jobs, streaming
from duebook.plans import (
    activity,
    aging,
    audit,
    ledger,
    models,
    network,
    quality,
    report,
    settlement,
)

REPORTS = (report, ledger, aging, settlement, activity, audit, quality, network, models)
PACKAGES = (*REPORTS, jobs, streaming)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
