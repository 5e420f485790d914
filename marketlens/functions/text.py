"""Text normalisation expressions that run inside the JVM."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters of the Basic Multilingual Plane whose canonical decomposition,
    with combining marks dropped, is a single other character — and that character.

    Built from the Unicode database at first use (a rule, not a listing).
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(text: Column) -> Column:
    """Remove accents: precomposed letters become their base letter and
    combining marks are dropped, as canonical decomposition without marks does
    (letters that decompose into several base characters, such as Hangul
    syllables, are left composed)."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(text, src, dst), r"\p{M}", "")


def collapse_spaces(text: Column) -> Column:
    """Trim and turn every inner run of white space, Unicode's included, into one space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normalized_prefix(prefix: Column) -> Column:
    """Postcode prefix left-padded with zeros to five digits; a longer one stays as it is."""
    trimmed = F.trim(prefix)
    return F.lpad(trimmed, F.greatest(F.length(trimmed), F.lit(5)), "0")
