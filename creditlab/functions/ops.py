"""Reusable column operators for credit features.

Each function builds a Spark ``Column`` from built-in expressions, so every
feature stays inside whole-stage code generation and gives the same result
with ANSI mode on or off.  Flags are 0/1 integers that are never NULL: a NULL
condition counts as false, as the feature definitions require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def flt(x) -> Column:
    """Single-precision view of a value, for arithmetic done in float."""
    return _col(x).cast("float")


def dbl(x) -> Column:
    """Double-precision view of a value."""
    return _col(x).cast("double")


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def missing_indicator(x) -> Column:
    """1 when the value is NULL, else 0."""
    return flag(_col(x).isNull())


def impute(x, value) -> Column:
    """Replace NULL by a constant of the column's own type."""
    c = _col(x)
    return F.coalesce(c, F.lit(value))


def mask_when_missing(x, other, fill=0.0, as_type: str = "float") -> Column:
    """Zero a value where another column is missing (the other may be 0)."""
    return F.when(_col(other).isNull(), F.lit(fill).cast(as_type)).otherwise(_col(x))


def outlier_clean(x, limit: float, fill=0.0, as_type: str = "float") -> Column:
    """The value, or ``fill`` where it is above ``limit`` (``limit`` itself stays)."""
    c = _col(x)
    return F.when(dbl(c) > F.lit(float(limit)), F.lit(fill).cast(as_type)).otherwise(c)


def outlier_value(x, limit: float, as_type: str = "float") -> Column:
    """The value where it is above ``limit``, else 0 (NULL gives 0)."""
    c = _col(x)
    return F.when(dbl(c) > F.lit(float(limit)), c).otherwise(F.lit(0).cast(as_type))


def code_clean(x, limit: int, fill: int) -> Column:
    """Recode values above ``limit`` (reporting codes) to ``fill``."""
    c = _col(x)
    return F.when(c > F.lit(limit), F.lit(fill)).otherwise(c)


def equals_flag(x, value) -> Column:
    """1 where the value equals ``value``; NULL gives 0."""
    return flag(_col(x) == F.lit(value))


def above_flag(x, limit) -> Column:
    """1 where the value is strictly above ``limit``; NULL gives 0."""
    return flag(_col(x) > F.lit(limit))


def below_flag(x, limit) -> Column:
    """1 where the value is strictly below ``limit``; NULL gives 0."""
    return flag(_col(x) < F.lit(limit))


def guarded_above_flag(x, limit, guard: Column) -> Column:
    """1 where ``guard`` holds and the value is strictly above ``limit``."""
    return flag(guard & (_col(x) > F.lit(limit)))


def divisible_flag(x, n: int) -> Column:
    """1 where the integer value is a multiple of ``n`` (0 and negatives included)."""
    return flag((_col(x) % F.lit(n)) == F.lit(0))


def flag_product(*flags) -> Column:
    """Product of 0/1 flags: 1 only where every flag is 1."""
    acc = _col(flags[0])
    for f in flags[1:]:
        acc = acc * _col(f)
    return acc


def flag_sum(*terms) -> Column:
    """Sum of flags (or flag products): how many of the conditions hold."""
    acc = _col(terms[0])
    for t in terms[1:]:
        acc = acc + _col(t)
    return acc


def ratio(a, b) -> Column:
    """a / b as double; NULL when b is 0 or either is NULL."""
    return F.try_divide(dbl(a), dbl(b))


def zero_safe_ratio(a, b) -> Column:
    """a / b, or 0 when b is 0 (even where a is NULL)."""
    return F.when(_col(b) == F.lit(0), F.lit(0.0)).otherwise(ratio(a, b))


def smoothed_ratio(a, b) -> Column:
    """a / (1 + b): a count per household member, line or loan."""
    return ratio(a, F.try_add(_col(b), F.lit(1)))


def log10_or_zero(x) -> Column:
    """Base-10 log; 0 for NULL, zero or negative input."""
    return F.coalesce(F.log10(dbl(x)), F.lit(0.0))


def log10_or_null(x) -> Column:
    """Base-10 log; NULL for NULL, zero or negative input."""
    return F.log10(dbl(x))


def ln1p(x) -> Column:
    """Natural log of one plus the value; NULL at or below -1."""
    return F.log1p(dbl(x))


def log_difference(log_a, b) -> Column:
    """A ratio in log space: ``log_a - ln(1 + b)``."""
    return _col(log_a) - ln1p(b)


def floored_log_product(a, b, floor: int = 1) -> Column:
    """Zero-filled base-10 log of ``max(a, floor) * b``, the product in float."""
    return log10_or_zero(flt(F.greatest(_col(a), F.lit(floor))) * flt(b))


def gated_remainder(share, amount, gate: Column) -> Column:
    """``(1 - share) * amount`` in float, or 0 where ``gate`` holds."""
    rest = (F.lit(1.0).cast("float") - flt(share)) * flt(amount)
    return F.when(gate, F.lit(0.0).cast("float")).otherwise(rest)


def shifted_log10(x, shift: int) -> Column:
    """Base-10 log of ``x - shift``; NULL at or below the shift, never filled."""
    return log10_or_null(dbl(x) - F.lit(float(shift)))


def total(*xs) -> Column:
    """Row-wise integer sum; NULL when any term is NULL or the sum overflows."""
    acc = _col(xs[0])
    for x in xs[1:]:
        acc = F.try_add(acc, _col(x))
    return acc


def difference(a, b) -> Column:
    """Row-wise integer difference; NULL when either is NULL or it overflows."""
    return F.try_subtract(_col(a), _col(b))
