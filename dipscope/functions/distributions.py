"""Probability distributions not available in Spark SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_cdf(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the lower-tail probability of Student's t, or null for a null statistic.

    Uses the regularized incomplete beta function from Commons Math, which ships with Spark.
    """
    dof = degrees_of_freedom.cast("double")
    two_tailed_p = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        dof / (dof + statistic * statistic),
        dof / 2,
        F.lit(0.5),
    ).cast("double")
    return F.when(statistic < 0, two_tailed_p / 2).when(
        statistic >= 0, 1 - two_tailed_p / 2
    )
