"""String helpers that keep Python's notion of white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, separators 0x1c-0x1f,
# NEL, and every Unicode space separator (Zs, Zl, Zp).
_WS = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included (``trim`` removes only blanks)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def strip_all(arr: Column, drop_empty: bool = True) -> Column:
    """Strip every item of a string array, optionally dropping items left empty."""
    stripped = F.transform(arr, lambda s: strip_ws(s))
    return F.filter(stripped, lambda s: s != "") if drop_empty else stripped


def slug_key(col: Column) -> Column:
    """Lower-case, runs outside ``a-z0-9`` become one underscore, stripped at both ends."""
    lowered = F.lower(col)
    return F.regexp_replace(F.regexp_replace(lowered, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")
