"""Helpers for writing per-row logic as Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)
