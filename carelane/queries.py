"""Registry of the predefined queries from all packages, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from carelane.forecasts import queries as forecasts
from carelane.ingest import queries as ingest
from carelane.jobs import queries as jobs
from carelane.plans import queries as plans
from carelane.reports import queries as reports
from carelane.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (ingest, jobs, plans, reports, streaming, forecasts)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
