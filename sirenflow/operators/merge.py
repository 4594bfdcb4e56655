"""Keyed merges expressed as pure DataFrame transforms.

Plain Parquet has no MERGE, so a merge computes all rows of the target it is
given; the caller writes them as a new version of the table or of the months
they are from (see `sirenflow.plans.monthly`). Both
merges shuffle each side once on the key; the aggregate on the batch leaves
it hash-partitioned by key, which the join then reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.timecalc import date_literal, ntz_literal


def upsert_first_payload(target: DataFrame, batch: DataFrame, key: str, order: Column | str,
                         update_columns: list[str], loaded_at, loaded_at_column: str | None = "_loaded_at",
                         columns: list[str] | None = None, merged: DataFrame | None = None) -> DataFrame:
    """Insert new keys with their first payload; refresh only audit columns of known keys.

    The batch is taken in `order`. A key already in `target` keeps all its
    columns except `update_columns`, which take the value of the key's last
    batch row, and `loaded_at_column`, which becomes `loaded_at`. A new key
    takes its first batch row, with `update_columns` from its last row.
    Keys absent from the batch are unchanged. Duplicate keys inside the
    batch collapse to one row. `target` must hold one row per key.

    Batches that arrive out of order need `merged`: (key, first, last), the
    order of the first and last rows that earlier batches brought for a key,
    `first` being NULL for keys that no batch had inserted. A batch row from
    before `first` then replaces the payload, and one from before `last`
    leaves `update_columns` and the load stamp as they are.
    """
    columns = columns or target.columns
    order_col = F.col(order) if isinstance(order, str) else order
    payload_cols = [c for c in columns if c not in (key, loaded_at_column, *update_columns)]
    b = batch.withColumn("_seq", order_col)
    agg = b.groupBy(key).agg(
        F.min_by(F.struct(*payload_cols), "_seq").alias("_first"),
        F.max_by(F.struct(*update_columns), "_seq").alias("_last"),
        F.min("_seq").alias("_from"), F.max("_seq").alias("_to"),
    ).withColumn("_in_batch", F.lit(True))
    sooner, later = F.lit(False), F.lit(True)
    if merged is not None:
        agg = agg.join(merged.select(key, "first", "last"), key, "left")
        sooner = F.coalesce(F.col("_from") < F.col("first"), sooner)
        later = F.coalesce(F.col("_to") > F.col("last"), later)
    t = target.select(*columns).withColumn("_in_target", F.lit(True))
    j = t.alias("t").join(agg.alias("b"), key, "full_outer")
    stamp = loaded_at if isinstance(loaded_at, Column) else ntz_literal(loaded_at)
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c == loaded_at_column:
            out.append(F.when(F.col("_in_batch") & (later | F.col("_in_target").isNull()), stamp).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in update_columns:
            out.append(F.when(F.col("_in_batch") & later, F.col(f"_last.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_target") & ~sooner, F.col(f"t.{c}")).otherwise(F.col(f"_first.{c}")).alias(c))
    return j.select(*out)


def keyed_replace(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace whole rows whose key is in `batch` and add new keys.

    `batch` must hold one row per key. Applying the same batch twice gives
    the same table.
    """
    cols = target.columns
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(batch.select(*cols))


def high_water_mark(df: DataFrame, column: str):
    """Greatest value of `column`, or None for an empty table or all NULLs."""
    return df.agg(F.max(column).alias("m")).collect()[0]["m"]


def after_mark(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly after `mark`; all rows when the mark is None.

    The mark is a literal, so the comparison reaches the Parquet scan.
    """
    if mark is None:
        return df
    kind = df.schema[column].dataType.typeName()
    if kind == "timestamp_ntz":
        lit = ntz_literal(mark)
    elif kind == "date":
        lit = date_literal(mark)
    else:
        lit = F.lit(mark)
    return df.where(F.col(column) > lit)
