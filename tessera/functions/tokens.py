"""Word tokens of a line of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of ASCII letters, optionally one apostrophe (U+0027) and more letters.
WORD_PATTERN = "[a-z]+(?:'[a-z]+)?"


def tokens(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """All tokens of the lower-cased text, left to right, as an array of strings.

    Accented and Cyrillic letters are not ASCII letters, so ``café`` gives
    ``caf``; a curly apostrophe splits ``it’s`` into ``it`` and ``s``.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(pattern), 0)


def kept_tokens(text: Column | str, min_word_length: int = 4, pattern: str = WORD_PATTERN) -> Column:
    """Tokens of at least ``min_word_length`` characters, apostrophe included."""
    return F.filter(tokens(text, pattern), lambda w: F.length(w) >= F.lit(min_word_length))
