"""Object-key expressions used by listing, copy and extraction jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def listing_key(line, marker: str = "pdf") -> Column:
    """The text of a listing line from the first ``marker`` to its end.

    Null when the line does not contain the marker (blank and summary lines).
    """
    ln = _col(line)
    pos = F.instr(ln, marker)
    return F.when(pos > 0, F.substr(ln, pos)).otherwise(F.lit(None).cast("string"))


def shard_char(key, pos: int = 9) -> Column:
    """The ``pos``-th character from the end of a key; null for shorter keys."""
    k = _col(key)
    return F.when(F.length(k) >= pos, F.substring(k, -pos, 1)).otherwise(F.lit(None).cast("string"))


def in_shard(key, values=("1", "2"), pos: int = 9) -> Column:
    """True when the key's shard character is one of ``values``."""
    return F.coalesce(shard_char(key, pos).isin(*values), F.lit(False))


def strip_prefix(key, prefix: str = "pdf/") -> Column:
    """Remove a leading ``prefix`` when present; later occurrences stay."""
    k = _col(key)
    return F.when(k.startswith(prefix), F.substr(k, F.lit(len(prefix) + 1))).otherwise(k)


def has_extension(key, ext: str = ".pdf") -> Column:
    """True when the key ends in ``ext``, compared without case."""
    k = _col(key)
    return F.coalesce(F.lower(F.right(k, F.lit(len(ext)))) == ext.lower(), F.lit(False))


def swap_extension(key, old: str = ".pdf", new: str = ".txt") -> Column:
    """Replace a final ``old`` extension (any case) by ``new``; else null."""
    k = _col(key)
    stem = F.substr(k, F.lit(1), F.length(k) - len(old))
    return F.when(has_extension(k, old), F.concat(stem, F.lit(new))).otherwise(F.lit(None).cast("string"))


def numbered_key(doc_id, base_month: int = 1001, months: int = 12) -> Column:
    """``<yymm>/<yymm>.<id>.pdf`` with the id zero-padded to four characters.

    Longer ids are kept whole (``%04d`` pads but never truncates, unlike
    ``lpad``); a negative id keeps its sign inside the four characters.
    """
    d = _col(doc_id).cast("long")
    yymm = (F.lit(base_month) + F.pmod(d, F.lit(months))).cast("string")
    return F.concat(yymm, F.lit("/"), yymm, F.lit("."), F.format_string("%04d", d), F.lit(".pdf"))


def last_segment(key) -> Column:
    """The part of a key after its last ``/``."""
    return F.substring_index(_col(key), "/", -1)


def is_unsafe_name(name) -> Column:
    """True for names that would escape a destination root.

    Empty names, absolute names and names with a ``..`` segment are unsafe.
    """
    n = _col(name)
    return (
        n.isNull()
        | (n == "")
        | n.startswith("/")
        | n.rlike(r"(^|/)\.\.(/|$)")
    )


def glob_regex(pattern: str) -> str:
    """Translate a single-segment glob (``*``, ``?``) into an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + "\\z"
