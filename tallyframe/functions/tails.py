"""P-values as column expressions, computed in the JVM by the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sqrt, try_reflect, when

NEGLIGIBLE_P = 1e-12

# Above this threshold, dof / (dof + t^2) is so close to 1 that the incomplete beta function loses precision.
_NORMAL_APPROX_DOF = 1e7


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    target = [lit(f"org.apache.commons.math3.special.{class_name}"), lit(method_name)]
    return try_reflect(*target, *(arg.cast("double") for arg in args)).try_cast(
        "double"
    )


def _zero_if_negligible(p: Column) -> Column:
    return when(p < NEGLIGIBLE_P, 0.0).otherwise(p)


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic; 0 when negligible."""
    exact = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, lit(0.5)
    )
    # Abramowitz and Stegun 26.7.8: the z-score with the same tail probability, with an error of order 1 / dof^2.
    z = F.abs(t) * (1 - 1 / (4 * dof)) / sqrt(1 + t * t / (2 * dof))
    normal_approx = _call_special_function("Erf", "erfc", z / 2**0.5)
    return _zero_if_negligible(
        when(dof > _NORMAL_APPROX_DOF, normal_approx).when(dof > 0, exact)
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic; 0 when negligible, 1 for zero degrees of freedom."""
    upper_tail = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return _zero_if_negligible(when(dof == 0, 1.0).when(dof > 0, upper_tail))


def f_test_p_value(
    statistic: Column, dof_between: Column, dof_within: Column
) -> Column:
    """Return the upper-tail p-value of an F statistic; 0 when negligible."""
    scaled = statistic * dof_between
    exact = _call_special_function(
        "Beta",
        "regularizedBeta",
        dof_within / (dof_within + scaled),
        dof_within / 2,
        dof_between / 2,
    )
    chi_square_approx = chi_square_p_value(scaled, dof_between)
    return when(dof_within > _NORMAL_APPROX_DOF, chi_square_approx).when(
        dof_within > 0, _zero_if_negligible(exact)
    )
