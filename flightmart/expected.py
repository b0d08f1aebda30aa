"""What the ready-made queries should return, stated independently in DuckDB SQL.

Each statement lies in the ``sql`` folder beside its query, and reads the tables of a data folder
as views under their names. ``<query>.sql`` states a whole result. Where part of a result is open,
such as surrogate keys or an estimate, ``<query>_fixed.sql`` states the rest.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).parent / "plans" / "shared_views.sql"


def result_sql(query: Callable) -> str | None:
    """SQL for the whole result of ``query``, if it can be stated."""
    return _read_sql(query, f"{query.__name__}.sql")


def fixed_columns_sql(query: Callable) -> str | None:
    """SQL for the fixed columns of a ``query`` that also has open ones."""
    return _read_sql(query, f"{query.__name__}_fixed.sql")


def with_shared_views(sql: str) -> str:
    """Put the views that most statements use, such as ``passengers`` and ``facts``, before ``sql``."""
    return f"{_SHARED_VIEWS.read_text()}SELECT * FROM (\n{sql}\n)"


def _read_sql(query: Callable, file_name: str) -> str | None:
    path = Path(inspect.getfile(query)).parent / "sql" / file_name
    return with_shared_views(path.read_text()) if path.exists() else None
