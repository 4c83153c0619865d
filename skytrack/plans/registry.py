"""Every job by name: ``JOBS[name](spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import inspect

from . import analytics, messages, models, store, streams


def _public_jobs(*modules):
    jobs = {}
    for m in modules:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == m.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                jobs[name] = fn
    return jobs


JOBS = _public_jobs(analytics, messages, models, store, streams)
