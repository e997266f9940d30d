"""Row hashes and surrogate keys computed from formatted column values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def as_text(c: Column | str, kind: str = "text") -> Column:
    """Format a value for hashing: times as 'YYYY-MM-DD HH:MM:SS', money with two
    decimals, text unchanged; NULL becomes empty text."""
    c = F.col(c) if isinstance(c, str) else c
    if kind == "time":
        s = F.date_format(c, TIME_FORMAT)
    elif kind == "money":
        # format_string renders NULL as the text 'null', so NULL is handled first.
        s = F.when(c.isNotNull(), F.format_string("%.2f", c))
    else:
        s = c.cast("string")
    return F.coalesce(s, F.lit(""))


def _joined(parts: Sequence[tuple[Column | str, str]], sep: str) -> Column:
    return F.concat_ws(sep, *[as_text(c, kind) for c, kind in parts])


def row_hash_hex(parts: Sequence[tuple[Column | str, str]], sep: str = "") -> Column:
    """Lower-case hex MD5 of the formatted values concatenated (no separator by default)."""
    return F.md5(_joined(parts, sep))


def row_hash_binary(parts: Sequence[tuple[Column | str, str]], sep: str = "") -> Column:
    """16-byte binary MD5 of the formatted values concatenated."""
    return F.unhex(F.md5(_joined(parts, sep)))


NULL_SENTINEL = "_tripflow_null_"


def surrogate_key(cols: Sequence[Column | str]) -> Column:
    """Deterministic string key of a tuple: MD5 over values joined by '-', NULLs as a sentinel.

    Equal tuples give equal keys. Values are cast to text, so ints and timestamps are exact.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
