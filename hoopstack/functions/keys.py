"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_surrogate_key(*parts: Column | str) -> Column:
    """Upper-case hex of each part's UTF-8 bytes, concatenated with no separator.

    League ``NBA`` and code ``BOS`` give ``4E4241424F53``. NULL if any part is
    NULL. Without a separator the key is ambiguous (``AB``+``C`` equals
    ``A``+``BC``); the team dimension keeps that behaviour on purpose.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*[F.hex(c) for c in cols])
