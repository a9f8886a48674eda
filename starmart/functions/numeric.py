"""Exact and NULL-safe numeric expressions.

Ratings carry one decimal, so sums of ratings are kept as integer tenths: the
mean of such values, rounded half to even, is then computed with integer
arithmetic and does not depend on the order in which a cluster adds them up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths(c: Column | str) -> Column:
    """A one-decimal double as an exact count of tenths (bigint)."""
    return F.round(_col(c) * F.lit(10)).cast("long")


def half_even_ratio(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """num / den rounded half to even at ``scale`` decimals, computed exactly.

    ``num`` and ``den`` are integral; ``den`` must be positive. NULL when
    ``den`` is NULL or 0.
    """
    x = _col(num).cast("long") * F.lit(10 ** scale)
    d = _col(den).cast("long")
    r = F.pmod(x, d)
    # x - r is a multiple of d, so this quotient is exact below 2^53.
    qi = ((x - r) / d).cast("long")
    twice = r * F.lit(2)
    rounded = (F.when(twice > d, qi + 1)
               .when((twice == d) & (F.pmod(qi, F.lit(2)) == 1), qi + 1)
               .otherwise(qi))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        rounded.cast("double") / F.lit(float(10 ** scale)))


def mean_of_tenths(sum_tenths: Column | str, n: Column | str) -> Column:
    """Exact mean of one-decimal values given their sum in tenths, as a double."""
    s = _col(sum_tenths).cast("double")
    d = _col(n).cast("double") * F.lit(10.0)
    return F.when(_col(n) > 0, s / d)


def rint_round(c: Column | str, scale: int) -> Column:
    """Round half to even on the scaled double: rint(x * 10^d) / 10^d."""
    factor = float(10 ** scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def safe_correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate: sample covariance over the product of
    sample standard deviations; NULL when n < 2 or either column is constant."""
    sx, sy = F.stddev_samp(_col(x)), F.stddev_samp(_col(y))
    return F.when((F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0),
                  F.covar_samp(_col(x), _col(y)) / (sx * sy))


def safe_slope(x: Column | str, y: Column | str) -> Column:
    """Least-squares slope of y on x as an aggregate; NULL when x is constant or n < 2."""
    vx = F.var_samp(_col(x))
    return F.when((F.count(F.lit(1)) >= 2) & (vx > 0), F.covar_samp(_col(x), _col(y)) / vx)


def safe_intercept(x: Column | str, y: Column | str) -> Column:
    """Intercept of the least-squares line of y on x as an aggregate."""
    return F.avg(_col(y)) - safe_slope(x, y) * F.avg(_col(x))
