"""Rounding rules.

Two rules are used.  The indicator table, the models and most reports round
half to even on the scaled double (``rint(x * 10^d) / 10^d``), which is what
NumPy/pandas rounding does.  The SQL-view family of outputs rounds half away
from zero on the scaled value.  Both stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_away(c, digits: int) -> Column:
    scale = float(10 ** digits)
    x = _col(c).cast("double")
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)
