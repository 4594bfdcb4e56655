"""Column expressions built only from `pyspark.sql.functions`, so they stay
inside whole-stage code generation."""

from sirenflow.functions.rounding import (
    decimal_from_unscaled, mean_decimal, round_ratio, rounded_unscaled, unscaled,
)
from sirenflow.functions.timecalc import (
    day_start, micros_between, month_start, seconds_between, sunday_zero_dow,
)

__all__ = [
    "decimal_from_unscaled", "mean_decimal", "round_ratio", "rounded_unscaled", "unscaled",
    "day_start", "micros_between", "month_start", "seconds_between", "sunday_zero_dow",
]
