"""Every named report and job, by name, for tools that pick one at run time."""

from __future__ import annotations

import inspect

from feedstream.plans import changelog_reports, counter_reports, jobs, listing_reports, post_topic_reports, topic_health

_MODULES = (listing_reports, post_topic_reports, changelog_reports, counter_reports, topic_health, jobs)


def reports() -> dict:
    """Name -> function of (spark, tables_dir) for every report and job."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "is_", "read_", "landed_", "post_records_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out
