"""Literal columns for complex types."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dictionary. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
