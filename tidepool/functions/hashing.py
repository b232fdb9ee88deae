"""Repeatable pseudo-random assignment of rows from a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_percent(key: Column, seed: int, parts: int = 100) -> Column:
    """A number in 0..99 (or below ``parts``) from the key and a seed, stable across runs and engines.

    The text ``'<seed>:<key>'`` is hashed with MD5; its first 8 hex digits, read as an
    unsigned integer, are taken modulo ``parts``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(parts)
