"""P-value column expressions, based on the incomplete beta function bundled with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import square

ALPHA = 0.05

# P-values below this are reported as 0.
MIN_P_VALUE = 1e-12

# Above this many degrees of freedom, Student's t matches the normal distribution to more digits
# than the beta function's argument can represent.
_NORMAL_APPROX_DOF = 1e8


def f_test_p_value(statistic: Column, degrees: Column) -> Column:
    """Return the upper-tail p-value of F(1, degrees); null for null input or ``degrees <= 0``."""
    capped_dof = F.least(degrees, F.lit(_NORMAL_APPROX_DOF))
    total = capped_dof + statistic
    shape = capped_dof / 2
    half = F.lit(0.5)
    # The two forms are equivalent, but the first is numerically accurate only for statistics
    # below 1 and the second only for those above.
    central_p = 1 - _regularized_beta(statistic / total, half, shape)
    tail_p = _regularized_beta(capped_dof / total, shape, half)
    p_value = F.when(statistic < 1, central_p).when(tail_p < MIN_P_VALUE, 0.0)
    return F.when((degrees > 0) & statistic.isNotNull(), p_value.otherwise(tail_p))


def t_tails(statistic: Column, degrees: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_test_p_value(square(statistic), degrees)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of correlation ``r`` over ``n`` rows, or null if ``n < 3``."""
    r_squared, degrees = square(r), n - 2
    p_value = f_test_p_value(F.try_divide(r_squared * degrees, 1 - r_squared), degrees)
    return F.when((degrees > 0) & (r_squared == 1), 0.0).otherwise(p_value)


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    java_class = F.lit("org.apache.commons.math3.special.Beta")
    method = F.lit("regularizedBeta")
    return F.reflect(java_class, method, x, a, b).cast("double")
