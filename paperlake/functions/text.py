"""Text clean-up applied to extracted PDF text.

PDF text extraction tends to leave typographic ligatures in words and ASCII
quote characters that split or glue terms.  The clean-up rewrites the seven
Latin ligatures as plain letters and deletes ASCII quotes.  Both steps are
JVM-side string functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin ligature characters U+FB00..U+FB06 and the letters written for them.
# U+FB05 deliberately becomes "ft" (Unicode NFKC would give "st").
LIGATURES = (
    ("ﬀ", "ff"),
    ("ﬁ", "fi"),
    ("ﬂ", "fl"),
    ("ﬃ", "ffi"),
    ("ﬄ", "ffl"),
    ("ﬅ", "ft"),
    ("ﬆ", "st"),
)

# ASCII double quote and apostrophe, deleted (not replaced by a space).
ASCII_QUOTES = "\"'"

LIGATURE_CLASS = "[ﬀ-ﬆ]"
QUOTE_CLASS = "[\"']"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_ligatures(text, mapping=LIGATURES) -> Column:
    """Rewrite each ligature character as its letters; nothing else changes."""
    out = _col(text)
    for ligature, letters in mapping:
        out = F.replace(out, F.lit(ligature), F.lit(letters))
    return out


def strip_quotes(text, quotes: str = ASCII_QUOTES) -> Column:
    """Delete ASCII double quotes and apostrophes (``it's`` -> ``its``)."""
    return F.translate(_col(text), quotes, "")


def clean_text(text) -> Column:
    """Ligatures expanded, then ASCII quotes deleted; idempotent."""
    return strip_quotes(expand_ligatures(text))


def count_matches(text, char_class: str) -> Column:
    """Number of characters of ``text`` in a regex character class."""
    t = _col(text)
    return (F.length(t) - F.length(F.regexp_replace(t, char_class, ""))).cast("long")
