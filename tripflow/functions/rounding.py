"""Exact measures: sums, means and ratios rounded half away from zero.

A double is summed exactly by splitting each value into its whole part and
its fractional part counted in millionths; both parts are summed as longs,
which is as fast as a double sum, and are combined into a decimal only once
per group.  Every stored money, distance and coordinate value has at most six
decimals, so the sum is exact and does not depend on how rows are split into
partitions.  Headroom: a long holds 9.2e18, so the millionths part overflows
only past about 9e12 values in one group, and the whole part only past sums
of 9.2e18 units; Spark's ANSI mode raises instead of wrapping if it ever did.

A rounded mean is then computed from the exact sum and count with integer
arithmetic: ``floor((2*|s|*10^p + n) / (2*n))``.  That avoids both binary
floating point (where 1.005 is 1.00499...) and the rounding that Spark's
decimal division applies at its result scale.

Every helper returns an ordinary Column, so it can sit inside ``agg`` next to
other aggregates and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal places kept when a double is summed exactly.
VALUE_SCALE = 6

# Helpers take either Columns or SQL expression text (a quoted column name such as
# ``col("fare_amount")`` below, or any SQL snippet).  Text is turned into one
# Column with a single ``F.expr`` call, which is far cheaper to build than a tree
# of small Column objects.
Expr = "Column | str"


def col(name: str) -> str:
    """SQL text for a column reference."""
    return "`" + name.replace("`", "``") + "`"


def as_decimal(c: Column, scale: int = VALUE_SCALE) -> Column:
    """A double or integer as a decimal with room for sums of 10^24 (row-level use only)."""
    return c.cast(DecimalType(24 + scale if scale <= 14 else 38, scale))


def round_to_long(c: Column) -> Column:
    """Nearest whole number of a double that is already within rounding error of one.

    ``floor(x + 0.5)`` is a plain floating-point floor; Spark's ``round`` on a
    double builds a BigDecimal per value.
    """
    return F.floor(c + F.lit(0.5))


def exact_sum_sql(x: str, scale: int = VALUE_SCALE) -> str:
    """SQL aggregate: exact sum of non-NULL doubles as ``decimal(38, scale)``."""
    unit = 10 ** scale
    return (f"CAST((CAST(sum(floor({x})) AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL(19,0)) "
            f"+ CAST(sum(floor(({x} - floor({x})) * {float(unit)}D + 0.5D)) AS DECIMAL(38,0))) "
            f"/ CAST({unit} AS DECIMAL(19,0)) AS DECIMAL(38,{scale}))")


def exact_sum(x: Expr, scale: int = VALUE_SCALE) -> Column:
    """Aggregate: exact sum of non-NULL doubles as ``decimal(38, scale)``; NULL when there are none."""
    if isinstance(x, str):
        return F.expr(exact_sum_sql(x, scale))
    whole = F.floor(x)
    unit = 10 ** scale
    frac = round_to_long((x - whole) * F.lit(float(unit)))
    micro = (F.sum(whole).cast(DecimalType(38, 0)) * F.lit(unit).cast(DecimalType(19, 0))
             + F.sum(frac).cast(DecimalType(38, 0)))
    return (micro / F.lit(unit).cast(DecimalType(19, 0))).cast(DecimalType(38, scale))


def round_div_sql(num: str, den: str, places: int, scale: int = VALUE_SCALE) -> str:
    """SQL for ``num / den`` rounded half away from zero; see :func:`round_div`.

    ``div`` is Spark's integral division, exact on decimals; ``num`` appears
    twice and ``den`` four times, which keeps the analysed plan small.
    """
    n = f"CAST(({num}) AS DECIMAL(30,{scale}))"
    d = f"CAST(({den}) AS DECIMAL(30,{scale}))"
    two = 2 * 10 ** places
    q = f"((abs({n}) * CAST({two} AS DECIMAL({len(str(two))},0)) + abs({d})) div (abs({d}) * CAST(2 AS DECIMAL(1,0))))"
    return f"CASE WHEN {d} <> 0 THEN signum({n}) * signum({d}) * {q} / {float(10 ** places)}D END"


def round_div(num: Expr, den: Expr, places: int, scale: int = VALUE_SCALE) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` is an exact decimal or integer (scale at most ``scale``), ``den`` an
    integer or exact decimal.  NULL when either is NULL or ``den`` is 0.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(round_div_sql(num, den, places, scale))
    num = F.expr(num) if isinstance(num, str) else num
    den = F.expr(den) if isinstance(den, str) else den
    n = num.cast(DecimalType(30, scale))
    d = den.cast(DecimalType(30, scale))
    two_pow = F.lit(2 * 10**places).cast(DecimalType(len(str(2 * 10**places)), 0))
    a = F.abs(n) * two_pow + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(DecimalType(1, 0))
    q = ((a - F.pmod(a, b)) / b).cast(DecimalType(38, 0))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def round_money(total: Column, places: int = 0) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(total, places).cast("double")


def mean_of(x: Expr, places: int, scale: int = VALUE_SCALE) -> Column:
    """Aggregate: mean of non-NULL values, exactly rounded; NULL when none."""
    if isinstance(x, str):
        return F.expr(round_div_sql(exact_sum_sql(x, scale), f"count({x})", places, scale))
    return round_div(exact_sum(x, scale), F.count(x), places, scale)


def mean_derived(x: str, places: int) -> Column:
    """Aggregate mean of a computed double such as a great-circle distance, which has more decimals than an exact sum keeps."""
    return F.round(F.avg(F.expr(x)), places)


def mean_minutes(seconds: Expr, places: int = 2) -> Column:
    """Aggregate: mean of ``seconds / 60`` for integer seconds, exactly rounded."""
    if isinstance(seconds, str):
        return F.expr(round_div_sql(f"sum({seconds})", f"count({seconds}) * 60", places))
    return round_div(F.sum(seconds), F.count(seconds) * 60, places)


def sum_rounded(x: Expr, places: int = 0) -> Column:
    """Aggregate: exact sum rounded half away from zero to whole units (or ``places``)."""
    if isinstance(x, str):
        return F.expr(f"CAST(round({exact_sum_sql(x)}, {places}) AS DOUBLE)")
    return round_money(exact_sum(x), places)


def mean_value(total: Column, count: Column) -> Column:
    """``total / count`` with 18 decimals, for comparing means whose totals and counts may be very large."""
    return F.when(count != 0, total.cast(DecimalType(38, 18)) / count.cast(DecimalType(20, 0)))


def round_value(value: Column, places: int) -> Column:
    """A value made of means, rounded half away from zero; the last three of its decimals are not trusted."""
    return F.round(F.round(value, 15), places).cast("double")


def pct(part: Expr, whole: Expr, places: int = 1) -> Column:
    """``100 * part / whole`` for integer counts, exactly rounded; NULL if whole is 0."""
    if isinstance(part, str) and isinstance(whole, str):
        return F.expr(round_div_sql(f"CAST(({part}) AS DECIMAL(30,0)) * 100", whole, places))
    part = F.expr(part) if isinstance(part, str) else part
    whole = F.expr(whole) if isinstance(whole, str) else whole
    return round_div(part.cast("decimal(30,0)") * 100, whole, places)
