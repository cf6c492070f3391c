"""JSON text of ranked pairs, such as ``[{"4":19},{"2":16}]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pairs_json(pairs: Column, key_field: str, value_field: str) -> Column:
    """An array of structs -> a JSON array of one-key objects ``{key: value}``, in array order.

    Keys are written as strings and values as JSON numbers, without blanks.
    """
    return F.to_json(F.transform(pairs, lambda p: F.create_map(p[key_field], p[value_field])))
