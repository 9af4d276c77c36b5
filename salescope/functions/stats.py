"""Distribution tails as Spark column expressions.

Spark SQL has no ``erf`` or incomplete beta, but the Apache Commons Math
library ships with Spark. ``try_reflect`` calls it per row (null in, null out)
and returns a string, which is cast back to double. These expressions are only
applied to aggregated results (one row per group), never to fact rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.expressions import col

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("try_reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def erfc(x: Column | str) -> Column:
    return _reflect(_ERF, "erfc", col(x))


def regularized_beta(x: Column | str, a: Column | str, b: Column | str) -> Column:
    return _reflect(_BETA, "regularizedBeta", col(x), col(a), col(b))


def normal_upper_tail(z: Column | str) -> Column:
    """P(Z > z) for a standard normal Z."""
    return erfc(col(z) / F.lit(math.sqrt(2.0))) / F.lit(2.0)


def chi2_1df_upper_tail(x: Column | str) -> Column:
    """P(X > x) for a chi-squared X with one degree of freedom."""
    return erfc(F.sqrt(col(x) / F.lit(2.0)))


def t_two_sided(t: Column | str, df: Column | str) -> Column:
    """Two-sided p of Student's t with ``df`` degrees of freedom."""
    tt, d = col(t).cast("double"), col(df).cast("double")
    return regularized_beta(d / (d + tt * tt), d / F.lit(2.0), F.lit(0.5))


def corr_p_value(r: Column | str, n: Column | str) -> Column:
    """Two-sided p of a correlation r over n pairs: t = r·√((n-2)/(1-r²)), n-2 df.

    p is 0 when |r| = 1 and null when r is null.
    """
    rr, nn = col(r).cast("double"), col(n).cast("double")
    t = rr * F.sqrt((nn - 2) / (F.lit(1.0) - rr * rr))
    return (
        F.when(rr.isNull(), F.lit(None).cast("double"))
        .when(F.abs(rr) >= 1.0, F.lit(0.0))
        .otherwise(t_two_sided(t, nn - 2))
    )
