"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """Widen a price to double and read NaN as NULL."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def safe_ratio_minus_one(p: Column, prev: Column) -> Column:
    """Simple return ``p / prev - 1``; NULL if either is NULL or ``prev`` is 0."""
    return F.try_divide(p, prev) - F.lit(1.0)


def annualized_return(product: Column, n: Column, scale: float) -> Column:
    """``product ** (scale / n) - 1``; NULL if ``n`` is 0 or the product is negative."""
    return F.when(
        (n > 0) & (product >= 0),
        F.pow(product, F.lit(float(scale)) / n) - F.lit(1.0),
    )


def annualized_stddev(sd: Column, n: Column, scale: float) -> Column:
    """Sample deviation times ``sqrt(scale)``; NULL below two observations."""
    return F.when(n >= 2, sd * F.lit(float(scale) ** 0.5))


def sharpe_ratio(ann_return: Column, ann_stddev: Column) -> Column:
    """Annualized return over annualized deviation, risk-free rate 0."""
    return F.when(ann_stddev != 0, ann_return / ann_stddev)


def student_t_two_sided_p(rho: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation ``rho`` over ``n`` pairs.

    With ``t = rho * sqrt((n - 2) / (1 - rho^2))`` and ``df = n - 2`` the
    p-value is the regularized incomplete beta ``I(df / (df + t^2); df/2, 1/2)``,
    and ``df / (df + t^2)`` simplifies to ``1 - rho^2``.  The beta function is
    the one in commons-math3, which ships with Spark.
    """
    x = F.greatest(F.least(F.lit(1.0) - rho * rho, F.lit(1.0)), F.lit(0.0))
    df = (n - 2).cast("double")
    p = _regularized_beta(x, df / 2.0, F.lit(0.5))
    return F.when((n > 2) & rho.isNotNull(), p)


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def student_t_quantile_975(df: Column) -> Column:
    """0.975 quantile of Student's t with ``df`` degrees of freedom.

    Bisection of the t distribution function, written with the regularized
    incomplete beta: ``P(T <= t) = 1 - I(df / (df + t^2); df/2, 1/2) / 2`` for
    ``t >= 0``.  200 halvings of [0, 1e6] reach double precision.
    """
    d = df.cast("double")

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        cdf = F.lit(1.0) - _regularized_beta(d / (d + mid * mid), d / 2.0, F.lit(0.5)) / 2.0
        return F.when(cdf < 0.975, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0e6).alias("hi"))
    q = F.aggregate(F.sequence(F.lit(1), F.lit(200)), start, step, lambda acc: (acc["lo"] + acc["hi"]) / 2.0)
    return F.when(d >= 1, q)
