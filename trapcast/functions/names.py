"""Identifier normalization."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_name(
    name: Column, suffixes: Sequence[str], aliases: Mapping[str, str]
) -> Column:
    """Strip at most one trailing suffix, then map any alias to its canonical name."""
    suffix_pattern = "|".join(re.escape(suffix) for suffix in suffixes)
    stem = F.regexp_replace(name, rf"(?:{suffix_pattern})\z", "")
    return F.coalesce(
        *[F.when(stem == alias, target) for alias, target in aliases.items()], stem
    )
