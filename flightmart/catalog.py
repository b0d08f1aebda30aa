"""Registry of built-in queries by name. Each takes a session and a data folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.audit import queries as audit
from flightmart.plans.changes import queries as changes
from flightmart.plans.history import queries as history
from flightmart.plans.ingest import queries as ingest
from flightmart.plans.marts import queries as marts
from flightmart.plans.models import queries as models
from flightmart.plans.quality import queries as quality
from flightmart.plans.reports import queries as reports
from flightmart.plans.security import queries as security
from flightmart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        marts,
        reports,
        security,
        audit,
        quality,
        changes,
        history,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
