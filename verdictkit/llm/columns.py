"""Helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value many times but works it out once for each row."""
    return F.transform(F.array(value), use)[0]
