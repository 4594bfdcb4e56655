"""Text keys used to group free-form values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def address_key(c) -> Column:
    """Trimmed, inner white space collapsed to one space, upper-cased."""
    return F.upper(F.regexp_replace(strip_ws(c), r"\s+", " "))


def normal_form(c) -> Column:
    """Trimmed and lower-cased: values equal here differ only in case or spaces."""
    return F.lower(strip_ws(c))
