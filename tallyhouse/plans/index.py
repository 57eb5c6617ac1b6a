"""Registry of all ready-to-run jobs, keyed by name."""

from tallyhouse.plans import (
    audits,
    fraud,
    gold,
    histories,
    ingestion,
    learning,
    reports,
    streams,
    validation,
)
from tallyhouse.plans.common import Job

JOB_MODULES = (
    ingestion,
    validation,
    histories,
    gold,
    reports,
    audits,
    fraud,
    learning,
    streams,
)

JOBS: dict[str, Job] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if getattr(member, "is_job", False)
}
