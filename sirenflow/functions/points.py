"""Point renderings.

The raw table stores a point as text. A GeoJSON point (text `type`, numeric
`coordinates`) is rendered as a mapping literal with single quotes:
`{'type': 'Point', 'coordinates': [-122.4194, 37.0]}`. Any other object is
kept as its compact JSON text; `{}` and null give NULL. The WKT rendering
`POINT(x y)` uses the first two coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sirenflow.functions.jsonvalues import NUMERIC_KINDS, kind


def double_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, with a fraction.

    Spark prints very small and very large doubles in E-notation
    (`1.0E-5`); those are rewritten digit for digit in plain decimal.
    """
    s = x.cast("string")
    a = F.regexp_replace(s, "^-", "")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_extract(a, r"^([0-9.]+)E", 1), r"\.", "")
    e = F.regexp_extract(a, r"E(-?[0-9]+)$", 1).cast("int")
    n = F.length(digits)
    int_len = e + 1
    whole = F.when(e < 0, F.lit("0")).when(n <= int_len, F.rpad(digits, int_len, "0")).otherwise(
        digits.substr(F.lit(1), int_len))
    frac = F.when(e < 0, F.concat(F.repeat(F.lit("0"), -e - 1), digits)).when(
        n <= int_len, F.lit("")).otherwise(digits.substr(int_len + 1, n))
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    plain = F.concat(sign, whole, F.lit("."), frac)
    return F.when(s.contains("E"), plain).otherwise(s)


def _coordinates(point: Column) -> Column:
    return F.try_variant_get(point, "$.coordinates", "array<double>")


# The stored point rendering, read back: the numbers between the brackets.
STORED_POINT = r"^\{'type': 'Point', 'coordinates': \[([^\]]*)\]\}$"


def parse_stored_point(text: Column) -> tuple[Column, Column, Column]:
    """(kind, lon, lat) from stored point text; kind is point, other or none."""
    t = F.trim(text)
    is_point = t.rlike(STORED_POINT)
    parts = F.split(F.regexp_extract(t, STORED_POINT, 1), r",\s*")
    has_two = is_point & (F.size(parts) >= 2) & (F.trim(F.get(parts, 1)) != "")
    lon = F.when(has_two, F.trim(F.get(parts, 0)).try_cast("double"))
    lat = F.when(has_two, F.trim(F.get(parts, 1)).try_cast("double"))
    k = F.when(text.isNull(), "none").when(is_point, "point").otherwise("other")
    return k, lon, lat


def stored_point_decimals(text: Column) -> tuple[Column, Column]:
    """Longitude and latitude as decimals exactly as written in stored text."""
    t = F.trim(text)
    parts = F.split(F.regexp_extract(t, STORED_POINT, 1), r",\s*")
    ok = t.rlike(STORED_POINT) & (F.size(parts) >= 2) & (F.trim(F.get(parts, 1)) != "")
    lon = F.when(ok, F.trim(F.get(parts, 0)).try_cast("decimal(38,18)"))
    lat = F.when(ok, F.trim(F.get(parts, 1)).try_cast("decimal(38,18)"))
    return lon, lat


# The JSON kinds of a point's parts are computed once as columns
# (`point_part_columns`), then both renderings read those columns; Spark keeps
# the two projections apart rather than repeat the kind checks.
PART_NAMES = ("_pk", "_ptk", "_pck", "_pc", "_p0k", "_p1k")


def point_part_columns(point: Column) -> list[Column]:
    """Kinds of the point, its `type`, its `coordinates` and the first two coordinates."""
    return [
        kind(point).alias("_pk"),
        kind(F.variant_get(point, "$.type", "variant")).alias("_ptk"),
        kind(F.variant_get(point, "$.coordinates", "variant")).alias("_pck"),
        _coordinates(point).alias("_pc"),
        kind(F.variant_get(point, "$.coordinates[0]", "variant")).alias("_p0k"),
        kind(F.variant_get(point, "$.coordinates[1]", "variant")).alias("_p1k"),
    ]





def _obj(k: Column) -> Column:
    return F.coalesce(k.startswith("OBJECT"), F.lit(False))


def _num(k: Column) -> Column:
    return F.coalesce(k.rlike("^" + NUMERIC_KINDS + "$"), F.lit(False))


def repr_from_parts(point: Column, point_json: Column) -> Column:
    """The stored text of a point from the columns of `point_part_columns`.

    `point_json` (the point's original JSON text) is only read for objects
    that are not GeoJSON points, so their key order survives.
    """
    pk, ptk, pck, pc = F.col("_pk"), F.col("_ptk"), F.col("_pck"), F.col("_pc")
    numeric = F.coalesce(pck.rlike("^ARRAY<(" + NUMERIC_KINDS + "|VOID)>$") & ~F.exists(pc, lambda x: x.isNull()),
                         F.lit(False))
    geo_ok = _obj(pk) & F.coalesce(ptk == "STRING", F.lit(False)) & numeric
    # Nearly all coordinates are right as Spark prints them; only E-notation needs a look at each number.
    printed = F.array_join(pc.cast("array<string>"), ", ")
    numbers = F.when(printed.contains("E"), F.array_join(F.transform(pc, double_text), ", ")).otherwise(printed)
    geo = F.concat(F.lit("{'type': '"), F.variant_get(point, "$.type", "string"),
                   F.lit("', 'coordinates': ["), numbers, F.lit("]}"))
    return (F.when(~_obj(pk) | (pk == "OBJECT<>"), F.lit(None).cast("string"))
            .when(geo_ok, geo)
            .otherwise(point_json))


def wkt_from_parts(point: Column) -> tuple[Column, Column, Column]:
    """(x, y, wkt) from the first two coordinates; all NULL with fewer than two numbers."""
    ok = _obj(F.col("_pk")) & _num(F.col("_p0k")) & _num(F.col("_p1k"))
    x = F.when(ok, F.variant_get(point, "$.coordinates[0]", "double"))
    y = F.when(ok, F.variant_get(point, "$.coordinates[1]", "double"))
    wkt = F.when(ok, F.format_string("POINT(%s %s)", double_text(x), double_text(y)))
    return x, y, wkt
