"""Helpers for batches of whole texts inside Spark tasks."""

from __future__ import annotations

import re
import sys
import types
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Letters and signs of western European text. Other characters take the slower, general paths.
UNUSUAL = re.compile("[^\x00-ɏ‐-‧‰-›€]")


def small_batches(frames: Iterable[pd.DataFrame], text: str = "text",
                  chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches so that each holds about `chars` characters, or one longer text."""
    for frame in frames:
        if len(frame):
            part = frame[text].str.len().fillna(0).cumsum() // chars
            for _, rows in frame.groupby(part, sort=False):
                yield rows


def per_text(function, returns: str) -> Callable[..., Column]:
    """A column function from one that maps lists of values to a list of results.

    It keeps the other columns of a row inside Spark. `function()` is called
    once in each task and returns the mapping, so that it may load a model;
    results are tuples in the order of `returns` if that is a struct.
    """
    struct = returns.startswith("struct<")
    names = re.findall(r"(\w+):", returns) if struct else []

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        each = function()
        for columns in batches:
            found = list(each(*([columns] if isinstance(columns, pd.Series) else columns)))
            yield pd.DataFrame(found, columns=names) if struct else pd.Series(found)

    # Declared so that Spark neither repeats the work nor moves it into filters.
    return pandas_udf(run, returns).asNondeterministic()


def kept_in_worker(name: str, make: Callable[[], object]):
    """What `make()` returns, made once in a Python process and kept for its later tasks.

    Tasks carry the modules of this package with them, so a module of its own holds what is kept.
    """
    home = sys.modules.setdefault("sirenflow_kept_in_worker", types.ModuleType("sirenflow_kept_in_worker"))
    if name not in vars(home):
        vars(home)[name] = make()
    return vars(home)[name]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)
