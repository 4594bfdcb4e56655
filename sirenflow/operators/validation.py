"""Validate and type decoded records against the incident schema.

Each record's JSON text is parsed once into a struct of VARIANT fields, so
every field keeps its JSON kind: a zip code sent as a number is an error,
absent and null are told apart, and unknown fields are ignored. All checks
are column expressions; nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.jsonvalues import TIMESTAMP_TEXT
from sirenflow.functions.points import point_part_columns, repr_from_parts, wkt_from_parts
from sirenflow.schema import (
    RECORD_FIELDS, REQUIRED_FIELDS, STRICT_REQUIRED_FIELDS, TEXT_FIELDS, TIME_FIELDS,
)

# Profiles: which fields are required and how the point is rendered.
PROFILES = {
    "load": {"required": REQUIRED_FIELDS, "point": "repr"},
    "strict": {"required": STRICT_REQUIRED_FIELDS, "point": "wkt"},
}


def parse_fields(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add `_f`, the record parsed once into one VARIANT per known field.

    A field that is absent gives NULL; a JSON null gives a VARIANT null, so
    the two stay apart. Text that is not JSON parses to NULL, and every
    field of it is then absent.
    """
    v = F.try_parse_json(F.col(record_col))
    return records.withColumn(
        "_f", F.struct(*[F.variant_get(v, f"$.{f}", "variant").alias(f) for f in RECORD_FIELDS]))


def _field(name: str):
    return F.col("_f").getField(name)


def _kind(name: str):
    return F.col(f"_k_{name}")


def kind_columns() -> list:
    """One JSON-kind column per record field (NULL when the field is absent)."""
    return [F.schema_of_variant(_field(f)).alias(f"_k_{f}") for f in RECORD_FIELDS]


def _missing_or_null(name: str):
    return _kind(name).isNull() | (_kind(name) == "VOID")


def typed_fields(record_col: str = "record", point_mode: str = "repr") -> list:
    """Typed columns of the record fields; NULL where absent, null or invalid.

    Reads the kind columns of `kind_columns` and `point_part_columns`.
    """
    cols = []
    for f in RECORD_FIELDS:
        v = _field(f)
        is_text = _kind(f) == "STRING"
        if f in TEXT_FIELDS:
            cols.append(F.when(is_text, F.try_variant_get(v, "$", "string")).alias(f))
        elif f in TIME_FIELDS:
            s = F.when(is_text, F.try_variant_get(v, "$", "string"))
            cols.append(F.when(s.rlike(TIMESTAMP_TEXT), s.try_cast("timestamp_ntz")).alias(f))
        elif point_mode == "repr":
            cols.append(repr_from_parts(v, F.get_json_object(F.col(record_col), "$.point")).alias(f))
        else:
            cols.append(wkt_from_parts(v)[2].alias(f))
    return cols


def field_errors(profile: str = "load") -> list:
    """(field, failing-condition) per record field, in column order.

    Reads the typed columns and the kind columns.
    """
    required = set(PROFILES[profile]["required"])
    checks = []
    for f in RECORD_FIELDS:
        absent = _missing_or_null(f)
        if f in TEXT_FIELDS:
            bad = ~(absent | (_kind(f) == "STRING"))
        elif f in TIME_FIELDS:
            bad = ~(absent | F.col(f).isNotNull())
        else:
            bad = ~(absent | F.coalesce(_kind(f).startswith("OBJECT"), F.lit(False)))
        if f in required:
            bad = bad | absent
        checks.append((f, F.coalesce(bad, F.lit(True))))
    return checks


def validate(records: DataFrame, profile: str = "load", record_col: str = "record",
             keep: list[str] | None = None, output: list[str] | None = None) -> DataFrame:
    """Validate records: `valid`, `errors` (failing fields in column order) and typed fields.

    `keep` names input columns carried through in front (positions, run ids).
    `output` names the columns to return if not all are wanted. Every field is
    checked all the same, but values that nobody reads are not rendered.
    Three projections: JSON kinds, then typed values, then errors; each
    costly check is evaluated once per record.
    """
    keep = keep if keep is not None else [c for c in records.columns if c != record_col]
    parsed = parse_fields(records, record_col)
    staged = parsed.select(*keep, F.col(record_col), "_f", *kind_columns(),
                           *point_part_columns(_field("point")))
    mode = PROFILES[profile]["point"]
    kinds = [f"_k_{f}" for f in RECORD_FIELDS]
    typed = staged.select(*keep, F.col(record_col), *kinds, *typed_fields(record_col, mode))
    errors = F.array_compact(F.array(*[F.when(bad, F.lit(f)) for f, bad in field_errors(profile)]))
    out = typed.select(*keep, F.col(record_col), errors.alias("errors"), *RECORD_FIELDS)
    out = out.withColumn("valid", F.size("errors") == 0)
    if output is not None:
        out = out.select(*output)
    # A one-element generator keeps later filters on `valid` above this point.
    # Pushed below, they would inline the whole validation into one predicate
    # too large to compile, and evaluate it twice.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def rejected(validated: DataFrame) -> DataFrame:
    """Invalid records with their raw text, reasons and the id when it is text."""
    return validated.where(~F.col("valid"))
