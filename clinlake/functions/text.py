"""Text expressions shared by indexing and search.

Tokens are the maximal runs of two or more word characters (Unicode
letters, Unicode digits, underscore) of the lower-cased text; terms are the
tokens plus each pair of adjacent tokens joined by one space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column) -> Column:
    """Array of tokens of ``text`` (lower-cased), in order; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def terms(text: Column) -> Column:
    """Unigrams followed by adjacent-token bigrams."""
    t = tokens(text)
    bigrams = F.zip_with(
        F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))),
        F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(F.size(t) >= 2, F.concat(t, bigrams)).otherwise(t)


def none_text(c: Column) -> Column:
    """A value as Python would print it inside text: NULL becomes 'None'."""
    return F.coalesce(c.cast("string"), F.lit("None"))
