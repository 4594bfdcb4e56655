"""Typing JSON values held as VARIANT: their JSON kind and strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names a JSON number can take.
NUMERIC_KINDS = r"(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))"

# A zone-free timestamp as text: a date, or a date and time with an optional
# fraction. Offsets, 'Z', spaces and partial values do not match.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def kind(v: Column) -> Column:
    """The variant's Spark type name; NULL when the JSON field is absent."""
    return F.schema_of_variant(v)


def json_type(v: Column) -> Column:
    """JSON kind of a variant: string, number, boolean, null, object or array."""
    k = kind(v)
    return (F.when(k == "STRING", "string")
            .when(k.rlike("^" + NUMERIC_KINDS + "$"), "number")
            .when(k == "BOOLEAN", "boolean")
            .when(k == "VOID", "null")
            .when(k.startswith("OBJECT"), "object")
            .when(k.startswith("ARRAY"), "array"))


def is_string(v: Column) -> Column:
    return kind(v) == "STRING"


def text_value(v: Column) -> Column:
    """The string when the value is a JSON string, else NULL."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def timestamp_value(v: Column) -> Column:
    """A zone-free timestamp from a JSON string naming a real instant, else NULL."""
    s = text_value(v)
    return F.when(s.rlike(TIMESTAMP_TEXT), s.try_cast("timestamp_ntz"))


