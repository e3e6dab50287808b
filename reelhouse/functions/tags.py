"""Tag slots and facet sets.

Descriptions carry tag lists as ``", "``-joined text. The marts keep the first
three genres and two themes as slot columns; facets compare sets built from
those slots, and studios split at every comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRE_SLOTS = ("genre_1", "genre_2", "genre_3")
THEME_SLOTS = ("theme_1", "theme_2")


def list_slot(joined: Column, index: int) -> Column:
    """The ``index``-th (0-based) part of a ``", "``-joined list; null when absent.

    An empty list is ``''``, which splits to one empty part, so its first slot is ``''``.
    """
    return F.get(F.split(joined, ", "), index)


def slot_set(*slots: str) -> Column:
    """The non-null values of slot columns, as an array ('' kept)."""
    return F.array_compact(F.array(*[F.col(s) for s in slots]))


def studio_set(studios: Column) -> Column:
    """Studio names split at every ',' and trimmed (Unicode white space); empty for null."""
    parts = F.transform(F.split(studios, ","), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.when(studios.isNull(), F.array().cast("array<string>")).otherwise(parts)


def genre_set() -> Column:
    return slot_set(*GENRE_SLOTS)


def theme_set() -> Column:
    return slot_set(*THEME_SLOTS)
