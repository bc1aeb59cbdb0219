"""List text such as "['a', 'b']" stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted before splitting: brackets and single quotes.
LIST_NOISE = r"[\[\]']"
# Separator between list items: comma followed by one space.
LIST_SEPARATOR = ", "


def parse_list(c: Column | str, drop_empty: bool = False, strict: bool = False) -> Column:
    """Split list text into an array by character stripping, as the catalogue always has.

    Every '[', ']' and single quote is deleted and the rest is split on ', '.
    ``'[]'`` becomes ``['']`` unless ``drop_empty``; NULL stays NULL.  A genre
    holding ', ' becomes two items, and double quotes are kept, so
    ``["kid's pop"]`` reads as ``'"kids pop"'``.  ``strict`` reads the text
    as a quoted list instead (``from_json``), which keeps apostrophes and
    commas inside items.
    """
    col = F.col(c) if isinstance(c, str) else c
    if strict:
        items = F.from_json(col, "array<string>", {"allowSingleQuotes": "true"})
        return F.filter(items, lambda x: x != F.lit("")) if drop_empty else items
    items = F.split(F.regexp_replace(col, LIST_NOISE, ""), LIST_SEPARATOR, -1)
    if drop_empty:
        return F.filter(items, lambda x: x != F.lit(""))
    return items


def ordered_pairs(items: str, first: str, second: str) -> Column:
    """Every two positions i < j of a sorted array as structs (``first``, ``second``), built inside the row."""
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(items) - 1),
            lambda i: F.transform(
                F.sequence(i + 1, F.size(items)),
                lambda j: F.struct(F.element_at(items, i).alias(first), F.element_at(items, j).alias(second)),
            ),
        )
    )
