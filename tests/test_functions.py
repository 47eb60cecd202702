"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardstat.functions.periods import normalize_period, period_from_filename
from wardstat.functions.rounding import round_half_away, round_half_even


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_period(spark):
    raw = ["2025/Jul", "2025/jul", "2026/fevereiro", "2026/Xyz", "2025-07", " 2025/ Dez ", "2024/MARÇO", None]
    got = _one_col(spark, raw, normalize_period)
    assert got == ["2025-07", "2025-07", "2026-02", "2026-01", "2025-07", " 2025-12", "2024-03", None]


def test_period_from_filename(spark):
    got = _one_col(spark, ["rd2506.dbf", "ab2506.DBF", "Jul/2024", "x2506.dbfx"], period_from_filename)
    assert got == ["2025-06", "2025-06", "Jul/2024", "x2506.dbfx"]


def test_rounding(spark):
    vals = [0.125, 0.375, 2.5, -2.5, 1.005, 99.95]
    even = _one_col(spark, vals, lambda c: round_half_even(c, 2), "double")
    away = _one_col(spark, vals, lambda c: round_half_away(c, 1), "double")
    assert even[:4] == [0.12, 0.38, 2.5, -2.5]
    assert away[2:4] == [2.5, -2.5]
    assert _one_col(spark, [2.5, 3.5, -2.5], lambda c: round_half_even(c, 0), "double") == [2.0, 4.0, -2.0]
    assert _one_col(spark, [2.5, -2.5, 0.05], lambda c: round_half_away(c, 0), "double")[:2] == [3.0, -3.0]
