"""Check rows: (check, severity, passed, observed, expected).

Checks are one-row aggregates turned into report rows; a report is their
union.  ``observed`` and ``expected`` are decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_SCHEMA = "check string, severity string, passed boolean, observed string, expected string"


def _text(c: Column) -> Column:
    return c.cast("decimal(38,0)").cast("string")


def check_rows(frame: DataFrame, checks: list[tuple]) -> DataFrame:
    """One row per check from a one-row ``frame`` of aggregates, which is
    computed once.  A check is (name, severity, observed, expected) and, unless
    equality decides, the condition to pass."""
    rows = []
    for name, severity, observed, expected, *passed in checks:
        ok = passed[0] if passed else observed == expected
        rows.append(F.struct(F.lit(name).alias("check"), F.lit(severity).alias("severity"),
                             F.coalesce(ok, F.lit(False)).alias("passed"),
                             _text(observed).alias("observed"), _text(expected).alias("expected")))
    return frame.select(F.inline(F.array(*rows)))


def check_row(frame: DataFrame, name: str, severity: str, observed: Column, expected: Column) -> DataFrame:
    """One check row from a one-row ``frame`` of aggregates."""
    return check_rows(frame, [(name, severity, observed, expected)])


def zero_violations(df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Count violating rows for many conditions in one pass; each becomes a
    row with expected '0'."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                      for i, (_, _, cond) in enumerate(checks)])
    return check_rows(counts, [(name, sev, F.col(f"c{i}"), F.lit(0)) for i, (name, sev, _) in enumerate(checks)])


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_row(report: DataFrame) -> DataFrame:
    """The closing 'run' row: passes when no error check failed."""
    failed = report.agg(F.count_if((F.col("severity") == "error") & ~F.col("passed")).alias("f"))
    return check_row(failed, "run", "error", F.col("f"), F.lit(0))


class QualityFailure(RuntimeError):
    """Raised when a quality report has a failed error check."""


def assert_passed(report: DataFrame) -> None:
    failed = report.where((F.col("severity") == "error") & ~F.col("passed")).collect()
    if failed:
        names = ", ".join(r["check"] for r in failed)
        raise QualityFailure(f"quality checks failed: {names}")
