"""Find the (spark, folder) job function of a query name across the job modules."""

from __future__ import annotations

import importlib

JOB_MODULES = [
    "salesprep.plans.jobs",
    "salesprep.plans.corrections_jobs",
    "salesprep.plans.sketch_jobs",
    "salesprep.plans.cleaning_run",
    "salesprep.plans.incremental",
    "salesprep.plans.landing",
    "salesprep.streaming.jobs",
]


def job(name: str):
    for mod in JOB_MODULES:
        m = importlib.import_module(mod)
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
