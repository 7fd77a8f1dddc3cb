"""Numeric helpers with explicit NULL and NaN rules."""

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def half_away_round(col: Column | str, places: int) -> Column:
    """Round half away from zero: sign(x) * floor(|x| * 10^p + 0.5) / 10^p.

    Spark's ``round`` on a double works on the decimal expansion, which
    disagrees with this rule on values such as 1.005; the formula keeps every
    engine on one answer.  NaN stays NaN, NULL stays NULL and -0.0 becomes 0.0.
    """
    x = _c(col)
    scale = float(10 ** places)
    rounded = F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)).cast("double") / F.lit(scale) + F.lit(0.0)
    return F.when(F.isnan(x), x).otherwise(rounded)


def safe_ge(left: Column | str, right: Column | str) -> Column:
    """left >= right with NULL when either side is NULL and False when either
    is NaN (Spark would otherwise rank NaN above every number)."""
    a, b = _c(left), _c(right)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean"))
            .when(F.isnan(a) | F.isnan(b), F.lit(False))
            .otherwise(a >= b))


def rate_share(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator.isNull() | (denominator == 0), F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * numerator / denominator)
