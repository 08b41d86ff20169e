"""Text columns: composed ids, names and substrings with the source system's
rules (an empty string is a missing value, concatenation skips missing parts,
a substring that starts before the first character is empty)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def national_id(number: Column, check: Column) -> Column:
    """``number-check`` as text, e.g. ``12345678-K``; missing parts are empty."""
    return F.concat_ws("", number.cast("string"), F.lit("-"), check)


def full_name(*parts: Column, trim_end: bool = False) -> Column:
    """Name parts joined by one blank each; a missing part is empty text, so two
    blanks can meet. ``trim_end`` drops trailing blanks of the whole name."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(F.coalesce(part, F.lit("")))
    joined = F.concat_ws("", *pieces)
    return F.rtrim(joined) if trim_end else joined


def substr_from_end(col: Column, back: int, length: int) -> Column:
    """``length`` characters starting ``back`` characters from the end.

    Empty (NULL) when the text is shorter than ``back``, instead of starting
    at the first character.
    """
    return F.when(F.length(col) >= back, F.substring(col, -back, length))


def first_chars(col: Column, length: int) -> Column:
    return F.substring(col, 1, length)
