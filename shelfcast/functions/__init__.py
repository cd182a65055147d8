"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay in
the JVM and inside whole-stage code generation.
"""

from shelfcast.functions.columns import (
    EXACT,
    abc_label,
    demand_cv,
    exact,
    exact_sum,
    final_category,
    month_end,
    round2,
    xyz_label,
)

__all__ = [
    "EXACT",
    "abc_label",
    "demand_cv",
    "exact",
    "exact_sum",
    "final_category",
    "month_end",
    "round2",
    "xyz_label",
]
