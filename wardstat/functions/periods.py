"""Month labels.

Landed months read like ``2025/Jul``, ``2025/fevereiro`` or already
``2025-07``.  The ISO form is the text before the first ``/``, ``-`` and the
two-digit month of the first three letters after it; unknown letters give
``01``; text without ``/`` is kept unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "fev", "mar", "abr", "mai", "jun",
                       "jul", "ago", "set", "out", "nov", "dez"]


def _month_map() -> Column:
    pairs = []
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(f"{number:02d}")]
    return F.create_map(*pairs)


def normalize_period(c) -> Column:
    text = F.col(c) if isinstance(c, str) else c
    slash = F.instr(text, "/")
    year = F.substring_index(text, "/", 1)
    after = F.trim(F.substr(text, slash + F.lit(1)))
    key = F.lower(F.substr(after, F.lit(1), F.lit(3)))
    month = F.coalesce(F.try_element_at(_month_map(), key), F.lit("01"))
    return F.when(slash > 0, F.concat(year, F.lit("-"), month)).otherwise(text)


def period_from_filename(c) -> Column:
    """``rd2506.dbf`` (any case) to ``2025-06``; other text unchanged."""
    text = F.col(c) if isinstance(c, str) else c
    pattern = r"(?i)([0-9]{2})([0-9]{2})\.dbf$"
    hit = text.rlike(pattern)
    yy = F.regexp_extract(text, pattern, 1)
    mm = F.regexp_extract(text, pattern, 2)
    return F.when(hit, F.concat(F.lit("20"), yy, F.lit("-"), mm)).otherwise(text)
