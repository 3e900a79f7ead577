"""Tokenization and field extraction for text payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """Split text on every space (U+0020) and drop trailing empty tokens.

    Leading and interior empty tokens count as words, and an empty string is one empty word.
    Input without words (null or only spaces) returns null, which explodes to no rows.
    """
    trimmed = F.rtrim(text)
    return F.when((trimmed != "") | (text == ""), F.split(trimmed, " "))


def first_token(text: Column, delimiter: str) -> Column:
    """Return the text before the first delimiter."""
    return F.substring_index(text, delimiter, 1)


def last_token(text: Column, delimiter: str) -> Column:
    """Return the last non-empty token, or "" if none. `delimiter` must be a single character."""
    return F.substring_index(F.rtrim(text, F.lit(delimiter)), delimiter, -1)


def extract_field(text: Column, name: str) -> Column:
    """Return the value of the first semicolon-delimited ``name=value`` pair, or null if missing."""
    prefixed_text = F.concat(F.lit(";"), text)
    marker = f";{name}="
    remainder = F.substr(prefixed_text, F.instr(prefixed_text, marker) + len(marker))
    return F.when(prefixed_text.contains(marker), first_token(remainder, ";"))
