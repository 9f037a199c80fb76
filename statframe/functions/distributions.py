"""Upper-tail probabilities of the chi-square, Student t, F and normal laws.

Spark ships Apache Commons Math, whose special functions are called through
``try_reflect``. These columns are only ever evaluated on aggregated rows
(one row per test), never on input rows, so the reflection cost is nil.
``try_reflect`` returns NULL instead of failing on a NULL argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special."


def _reflect(cls: str, method: str, *args: Column) -> Column:
    call = F.try_reflect(F.lit(_SPECIAL + cls), F.lit(method), *[a.cast("double") for a in args])
    return call.cast("double")


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom.

    This is the regularized upper incomplete gamma Q(dof / 2, statistic / 2).
    With no degrees of freedom there is nothing to test, so the p-value is 1.
    """
    q = _reflect("Gamma", "regularizedGammaQ", dof / F.lit(2.0), statistic / F.lit(2.0))
    return F.when(dof <= 0, F.lit(1.0)).otherwise(q)


def student_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided Student tail P(|T| >= |t|) with ``dof`` degrees of freedom.

    Equal to the regularized incomplete beta I_x(dof / 2, 1 / 2) with
    x = dof / (dof + t^2), which keeps tiny p-values positive.
    """
    d = dof.cast("double")
    x = d / (d + t * t)
    return F.when(d > 0, _reflect("Beta", "regularizedBeta", x, d / F.lit(2.0), F.lit(0.5)))


def f_upper_tail(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """P(X >= statistic) for X with the F law of the given degrees of freedom.

    Equal to the regularized incomplete beta I_x(dof_within / 2, dof_between / 2)
    with x = dof_within / (dof_within + dof_between * statistic).
    """
    a, b = dof_between.cast("double"), dof_within.cast("double")
    x = b / (b + a * statistic)
    return F.when((a > 0) & (b > 0), _reflect("Beta", "regularizedBeta", x, b / F.lit(2.0), a / F.lit(2.0)))


def normal_two_sided(z: Column) -> Column:
    """Two-sided standard normal tail erfc(|z| / sqrt(2)), free of cancellation."""
    return _reflect("Erf", "erfc", F.abs(z) / F.lit(2.0 ** 0.5))
