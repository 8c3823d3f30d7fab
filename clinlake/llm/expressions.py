"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def array_of(values: list, kind: str) -> Column:
    """A constant array, quick to build however long it is; no value may hold a comma."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
