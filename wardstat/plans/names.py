"""Unit names: accent-free and title-case display forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.text import strip_accents_compat, title_case_name


def normalize_unit_names(flat: DataFrame) -> DataFrame:
    plain = F.coalesce(F.trim(strip_accents_compat(F.col("municipio"))), F.lit(""))
    with_plain = flat.select("line_no", "municipio", plain.alias("sem_acentos"))
    return with_plain.select("line_no", "municipio", "sem_acentos",
                             title_case_name(F.col("sem_acentos")).alias("titulo"))
