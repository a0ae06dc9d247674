"""JSON text in the form staging stores and deduplicates on.

Staged payloads have ``", "`` between items, ``": "`` after keys and nothing but printable ASCII.
Writing every record the same way keeps landing idempotent, since staging compares texts byte for byte.

Records nest to any depth, and a number's text depends on whether it was written as an integer, which
Spark's own JSON functions don't keep, so texts go through Python's JSON reader and writer in Arrow batches.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from settlekit.session import ship_package


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def written_anew(text: str) -> str:
    """A JSON text in the staging form; one that isn't exactly one JSON value stays as it is.

    Keys keep their order; a repeated key keeps its first place and its last value. Integers keep
    their digits. Other numbers are 64-bit floats in the fewest digits that read back equal; a text
    with one beyond their range, or nested too deeply to be read, stays as it is.
    """
    try:
        return json.dumps(json.loads(text, parse_constant=_not_json), allow_nan=False)
    except (ValueError, RecursionError):
        return text


def _texts(texts: pa.Array) -> pa.Array:
    sys.set_int_max_str_digits(0)  # integers of any length
    return pa.array([None if t is None else written_anew(t) for t in texts.to_pylist()], pa.string())


def serialize(spark: SparkSession, text: Column) -> Column:
    """``written_anew`` for a column of texts; NULL stays NULL."""
    ship_package(spark)
    return F.arrow_udf(_texts, StringType())(text)


# Serializing the parsed courier records gives back the stored texts, stated as SQL.
COURIER_RECORD_TEXT_SQL = "SELECT fetch_id, payload AS text FROM courier_feed"
