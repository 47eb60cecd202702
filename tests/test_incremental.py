"""Restartable merge, once-only page ingest and streaming jobs."""

from __future__ import annotations

import json
import os
import shutil

import pytest

from pyspark.sql import functions as F

from wardstat import jobs
from wardstat.sources.landed import Landed
from wardstat.streaming import monthly as stream_monthly
from wardstat.streaming import pages as page_ingest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _expected_merge(spark, rows):
    keys = ["codigo", "periodo", "medida"]
    return rows.groupBy(*keys).agg(
        F.max(F.struct("extraido_em", "valor")).alias("m"),
        F.count_distinct("extraido_em", "valor").cast("int").alias("versoes")).select(
        *keys, F.col("m.valor").alias("valor"), F.col("m.extraido_em").alias("atualizado_em"), "versoes")


def _in_parts(spark, base, folder, *names):
    """The landed tables as folders of part files, one for each month of landing or three for pages."""
    for name in names:
        table = Landed(spark, base).table(name)
        part = F.date_format("extraido_em", "yyyyMM") if "extraido_em" in table.columns else F.crc32("page_id") % 3
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        for value in sorted(x[0] for x in table.select(part).distinct().collect()):
            rows = table.where(part == value).toPandas()
            rows.to_parquet(os.path.join(folder, f"{name}.parquet", f"part-{value}.parquet"), coerce_timestamps="us",
                            allow_truncated_timestamps=True)


def _hide(folder, keep):
    """Take away all but the first ``keep`` files of each table; returns what puts them back."""
    moved = []
    for name in os.listdir(folder):
        for file in sorted(os.listdir(os.path.join(folder, name)))[keep:]:
            moved.append((os.path.join(folder, f"later-{name}-{file}"), os.path.join(folder, name, file)))
            os.rename(moved[-1][1], moved[-1][0])
    return lambda: [os.rename(*x) for x in moved]


MONTHLY = ("admissions_month", "amount_month", "stay_month")


def test_page_ingest_once(spark, sf001, scratch_dir, monkeypatch):
    source, root = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "pages")
    _in_parts(spark, sf001, source, "tab_pages")
    expected = _rows(jobs.extract_crosstab_pages(spark, sf001))
    put_back = _hide(source, 1)
    some = page_ingest.ingest_new_pages(Landed(spark, source), root)
    assert 0 < some.count() < len(expected)
    put_back()
    # A stop between the rows and the ids of a batch; then the rest, and a page file delivered again.
    with monkeypatch.context() as patch:
        patch.setattr(page_ingest, "seen_pages", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            page_ingest.ingest_new_pages(Landed(spark, source), root)
    assert _rows(page_ingest.ingest_new_pages(Landed(spark, source), root, files_per_batch=1)) == expected
    folder = os.path.join(source, "tab_pages.parquet")
    shutil.copy(os.path.join(folder, os.listdir(folder)[0]), os.path.join(folder, "again.parquet"))
    assert _rows(page_ingest.ingest_new_pages(Landed(spark, source), root)) == expected
    assert _rows(jobs.incremental_page_ingest(spark, sf001)) == expected


def _split_by_month(spark, df, ts, folder):
    """Write ``df`` as several files, one per month of ``ts``, in order."""
    months = sorted(r.m for r in df.select(F.date_format(ts, "yyyyMM").alias("m")).distinct().collect())
    for m in months:
        df.where(F.date_format(ts, "yyyyMM") == m).coalesce(1).write.parquet(os.path.join(folder, f"part-{m}"))
    return months


def test_stream_monthly_equals_batch_across_restart(spark, odd, scratch_dir):
    landed = Landed(spark, odd)
    src = os.path.join(scratch_dir, "src")
    df = landed.admissions_month()
    months = _split_by_month(spark, df, F.col("extraido_em"), src + "_all")
    os.makedirs(src)
    half = len(months) // 2
    for m in months[:half]:
        os.rename(os.path.join(src + "_all", f"part-{m}"), os.path.join(src, f"part-{m}"))
    root = os.path.join(scratch_dir, "state")
    stream_monthly.run_monthly_stream(spark, src + "/*", df.schema, root, max_files_per_trigger=3)
    for m in months[half:]:
        os.rename(os.path.join(src + "_all", f"part-{m}"), os.path.join(src, f"part-{m}"))
    stream_monthly.run_monthly_stream(spark, src + "/*", df.schema, root, max_files_per_trigger=3)
    got = _rows(stream_monthly.unit_totals(spark, root))
    rows = jobs.monthly_rows(landed).where(F.col("medida") == "internacoes")
    in_force = rows.groupBy("codigo", "periodo").agg(F.max(F.struct("extraido_em", "valor")).alias("m"))
    expected = in_force.groupBy("codigo").agg(
        F.sum(F.col("m.valor").cast("bigint")).alias("internacoes"), F.count(F.lit(1)).cast("int").alias("meses"),
        F.max("periodo").alias("ultimo_periodo"), F.max("m.extraido_em").alias("atualizado_em"))
    assert got == _rows(expected)


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir):
    for name in ("admissions_month", "facility_docs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_monthly_admissions, jobs.stream_facility_first_seen):
        one, parts = (job(spark, folder).select("codigo").collect() for folder in (sf0001, scratch_dir))
        assert len(one) > 0 and sorted(map(str, one)) == sorted(map(str, parts))
