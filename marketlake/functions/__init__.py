"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from marketlake.functions.parsing import (
    strict_decimal, strict_int, strict_timestamp, trimmed_int,
)
from marketlake.functions.measures import (
    calendar_days, hours_between, money_sum, percent_half_up,
)

__all__ = [
    "calendar_days", "hours_between", "money_sum", "percent_half_up", "strict_decimal",
    "strict_int", "strict_timestamp", "trimmed_int",
]
