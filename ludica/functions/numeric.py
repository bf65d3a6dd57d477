"""Rounding and p-value expressions.

p-values come from the commons-math3 special functions that ship with Spark,
called through ``reflect`` on the (usually one-row) result of an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Scale, round half to even, unscale: how pandas rounds a float column."""
    factor = float(10**digits)
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method), *args).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt 2)."""
    arg = F.abs(z).cast("double") / F.lit(2.0**0.5)
    return F.when(z.isNotNull() & ~F.isnan(z), _reflect_double("org.apache.commons.math3.special.Erf", "erfc", arg))


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: the regularized incomplete beta I_{df/(df+t^2)}(df/2, 1/2)."""
    t = t.cast("double")
    dof = dof.cast("double")
    x = dof / (dof + t * t)
    p = _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta", x, dof / F.lit(2.0), F.lit(0.5))
    return F.when(t.isNotNull() & dof.isNotNull() & (dof > 0) & ~F.isnan(t), p)


def chi_square_upper_p(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof / 2, x / 2)."""
    stat = stat.cast("double")
    dof = dof.cast("double")
    p = _reflect_double("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", dof / F.lit(2.0), stat / F.lit(2.0))
    return F.when(stat.isNotNull() & (dof > 0), p)
