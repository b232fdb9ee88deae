"""Literal string splitting with Python ``str.split(sep)`` semantics."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, keeping empty items.

    ``F.split`` takes a regex, so the separator is escaped; the limit of -1 keeps
    trailing empty items. Spark maps the empty string to an empty array, whereas a
    literal split gives one empty item, so that case is handled explicitly.
    NULL stays NULL.
    """
    c = _col(c)
    return F.when(c == F.lit(""), F.array(F.lit(""))).otherwise(
        F.split(c, re.escape(sep), -1)
    )


def head_token(c: Column | str, sep: str) -> Column:
    """Text before the first ``sep`` (the whole string when there is none)."""
    return F.substring_index(_col(c), sep, 1)


def tail_tokens(tokens: Column) -> Column:
    """All items of an array but the first (empty when it has one item or none)."""
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
