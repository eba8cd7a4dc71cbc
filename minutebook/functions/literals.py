"""Helpers for large literals in query plans, which the built-in functions would send to the JVM value by value."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal of ``data_type`` from nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_in_values(column: str, values: Collection[str]) -> Column:
    """Build a ``column IN (values)`` predicate that can be pushed down to Parquet scans."""
    return (
        F.expr(f"{column} IN ({', '.join(map(_sql_string_literal, sorted(values)))})")
        if values
        else F.lit(False)
    )


def _sql_string_literal(text: str) -> str:
    """Format ``text`` as a SQL string, using hex instead of escaping so that parser settings can't affect it."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ./:+-]*", text, re.ASCII)
        else f"string(X'{text.encode().hex()}')"
    )
