"""Text measures used by reports."""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

def whitespace_run() -> str:
    """Regex for a run of white space: the characters Python's ``str.split()`` splits on."""
    return _fold_tables()[2]


def word_count(text: Column) -> Column:
    """Number of white-space-separated words; 0 for empty or blank text and for NULL."""
    squeezed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_run(), " "))
    return F.when(squeezed == "", F.lit(0)).otherwise(F.size(F.split(squeezed, " "))).cast("long")


def squeeze_whitespace(text: Column) -> Column:
    """Each run of white space replaced by one space, then trimmed."""
    return F.trim(F.regexp_replace(text, whitespace_run(), " "))


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[dict[str, str], dict[str, str], str]:
    """Characters that lower-casing leaves alone but full case folding changes, split into
    one-to-one and one-to-many foldings, and the class of white-space characters; all derived
    from the Unicode data of the running Python."""
    single: dict[str, str] = {}
    multi: dict[str, str] = {}
    spaces = []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if ch.isspace():
            spaces.append(f"\\x{{{cp:x}}}")
        if ch.lower() != ch:
            continue
        folded = ch.casefold()
        if folded != ch:
            (single if len(folded) == 1 else multi)[ch] = folded
    return single, multi, "[" + "".join(spaces) + "]+"


def _escape_class(chars) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


def search_fold(text: Column) -> Column:
    """Unicode full case folding with every white-space run replaced by one space.

    Spark's lower-casing does most of the folding; the characters it leaves that full folding
    still changes are then mapped, one-to-one ones with a single ``translate`` and one-to-many
    ones (rare: sharp s, ligatures, Greek with iota subscript) only on rows that contain them.
    """
    single, multi, spaces = _fold_tables()
    src = "".join(single)
    dst = "".join(single[c] for c in src)
    folded = F.translate(F.lower(text), src, dst)
    expanded = folded
    for ch, rep in multi.items():
        expanded = F.replace(expanded, F.lit(ch), F.lit(rep))
    folded = F.when(folded.rlike(_escape_class(multi)), expanded).otherwise(folded)
    return F.regexp_replace(folded, spaces, " ")


def python_search_fold(text: str) -> str:
    """The same folding for a search term, in Python: case folding, white space squeezed, trimmed."""
    return " ".join(text.casefold().split())


def count_occurrences(haystack: Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle`` in ``haystack``, found from the left."""
    if not needle:
        raise ValueError("the needle must not be empty")
    removed = F.replace(haystack, F.lit(needle), F.lit(""))
    return ((F.char_length(haystack) - F.char_length(removed)) / F.lit(len(needle))).cast("long")
