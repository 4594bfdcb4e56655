"""Builders for small incident tables used across tests."""

import datetime as dt

from sirenflow.schema import RAW_COLUMNS, STAGING_SCHEMA


def staging_rows(spark, rows):
    """Staging DataFrame from dicts; missing columns are NULL."""
    base = {c: None for c in RAW_COLUMNS}
    filled = []
    for r in rows:
        row = dict(base)
        row.update(r)
        row.setdefault("incident_number", "N-" + str(row["id"]))
        if row["incident_number"] is None:
            row["incident_number"] = "N-" + str(row["id"])
        if row["data_loaded_at"] is None:
            row["data_loaded_at"] = dt.datetime(2024, 1, 1)
        if row["_loaded_at"] is None:
            row["_loaded_at"] = dt.datetime(2024, 1, 1, 1)
        filled.append(tuple(row[f.name] for f in STAGING_SCHEMA.fields))
    return spark.createDataFrame(filled, STAGING_SCHEMA)


def ts(text):
    return dt.datetime.fromisoformat(text)


def normalize(rows):
    """Rows as sorted tuples for order-free comparison."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
