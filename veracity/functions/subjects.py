"""Canonical subject names for the feeds' raw categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw feed categories folded into canonical subjects (exact, case-sensitive match).
# Any other value, null included, passes through unchanged.
SUBJECT_MAPPING = {
    "Government News": "Politics",
    "politics": "Politics",
    "politicsNews": "Politics",
    "left-news": "Politics",
    "worldnews": "World",
    "Middle-east": "World",
    "US_News": "US",
    "News": "General",
}


def map_subject(col: Column | str, mapping: dict[str, str] | None = None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    mapping = SUBJECT_MAPPING if mapping is None else mapping
    out = None
    for raw, canonical in mapping.items():
        out = F.when(c == F.lit(raw), F.lit(canonical)) if out is None else out.when(c == F.lit(raw), F.lit(canonical))
    return c if out is None else out.otherwise(c)
