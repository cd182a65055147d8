"""Scalar column expressions of the scenario."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and quantities are summed as decimals so that a sum does not depend
# on how rows are split over partitions: a double sum can flip an item's
# class at a threshold from one run to the next.
EXACT = DecimalType(28, 6)

# Class limits of the demand-stability (XYZ) classification.
X_LIMIT = 0.10
Y_LIMIT = 0.25
# Width of the B band above the A threshold in the ABC classification.
B_BAND = 0.15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """The value as an exact decimal, ready to be summed."""
    return _col(c).cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column, returned as a double."""
    return F.sum(exact(c)).cast("double")


def round2(c: Column | str) -> Column:
    """Round to two places half to even, as ``rint(x * 100) / 100``."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def ntz(value: dt.datetime) -> Column:
    """A timestamp without time zone as a literal, independent of session and host zones."""
    seconds = value.second + value.microsecond / 1e6
    return F.make_timestamp_ntz(F.lit(value.year), F.lit(value.month), F.lit(value.day),
                                F.lit(value.hour), F.lit(value.minute), F.lit(seconds).cast("decimal(8,6)"))


def month_end(c: Column | str) -> Column:
    """Calendar month of a timestamp, labelled by its last day."""
    return F.last_day(F.to_date(_col(c)))


def abc_label(share: Column | str, threshold: float | Column = 80.0) -> Column:
    """A, B or C from a cumulative revenue share; a null share is C.

    Limits are inclusive and computed in double, so threshold 80 gives
    ``0.8`` and ``0.9500000000000001``.  ``threshold`` may be a column (one
    threshold per row, for example per saved run).
    """
    if isinstance(threshold, Column):
        a = threshold.cast("double") / F.lit(100.0)
        b = a + F.lit(B_BAND)
    else:
        a = F.lit(threshold / 100)
        b = F.lit(threshold / 100 + B_BAND)
    s = _col(share)
    return F.when(s <= a, F.lit("A")).when(s <= b, F.lit("B")).otherwise(F.lit("C"))


def demand_cv(std: Column | str, mean: Column | str) -> Column:
    """std / mean; 1.0 when std is null or the mean is 0. No absolute value."""
    s, m = _col(std), _col(mean)
    return F.when(s.isNull() | (m == F.lit(0.0)), F.lit(1.0)).otherwise(s / m)


def xyz_label(cv: Column | str) -> Column:
    """X if cv <= 0.10, Y if cv <= 0.25, else Z (limits inclusive)."""
    c = _col(cv)
    return (F.when(c <= F.lit(X_LIMIT), F.lit("X"))
            .when(c <= F.lit(Y_LIMIT), F.lit("Y"))
            .otherwise(F.lit("Z")))


def final_category(abc: Column | str, xyz: Column | str) -> Column:
    """Combined class, AX to CZ."""
    return F.concat(_col(abc), _col(xyz))
