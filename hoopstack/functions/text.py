"""Text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_award(c: Column | str) -> Column:
    """Award name trimmed of blanks and lower-cased: 'NBA MVP ' becomes 'nba mvp'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))
