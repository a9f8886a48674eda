"""Parsing of list-valued text columns.

Comma lists (professions, genres, known-for ids, crew ids) split on a literal
separator with no trimming, so ``actor`` and ``Actor`` or `` actor`` stay
different tokens. Character lists are JSON arrays of strings; anything that is
not exactly such an array is kept whole as one element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON array of strings, with optional whitespace; possessive quantifiers keep the
# Java regex engine linear on long inputs.
JSON_STRING_ARRAY = r'^\s*+\[\s*+(?:"(?:[^"\\]++|\\.)*+"\s*+(?:,\s*+"(?:[^"\\]++|\\.)*+"\s*+)*+)?\]\s*+$'


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Split text on a literal separator into an array; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, "\\Q" + sep + "\\E", -1)


def json_string_list(c: Column | str) -> Column:
    """Parse a JSON array of strings, keeping invalid text as a one-element array.

    NULL text gives a NULL array and ``[]`` an empty one; both later explode to
    a single NULL element.
    """
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.from_json(col, "array<string>")
    valid = col.rlike(JSON_STRING_ARRAY) & parsed.isNotNull()
    return (F.when(col.isNull(), F.lit(None).cast("array<string>"))
            .when(valid, parsed)
            .otherwise(F.array(col)))
