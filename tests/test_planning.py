"""Forecasts of admissions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardstat import jobs


def test_forecast_beats_the_year_before(spark, sf001):
    rows = jobs.demand_forecast(spark, sf001)
    assert rows.where("previsto IS NULL OR isnan(previsto) OR previsto < 0").count() == 0
    tested = rows.where("tipo = 'validacao' AND realizado IS NOT NULL AND ingenuo IS NOT NULL")
    ours, naive = tested.agg(F.sum(F.abs(F.col("previsto") - F.col("realizado"))),
                             F.sum(F.abs(F.col("ingenuo") - F.col("realizado")))).first()
    assert 0 < ours <= naive
