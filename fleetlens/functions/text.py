"""Tokenizing text lines the way the word-count job does.

Lines are split at every U+0020 space only; tabs, no-break and
ideographic spaces belong to tokens.  Leading and inner empty tokens are
kept, trailing empty tokens are dropped; an empty line gives one empty
token and a non-empty line of spaces gives none.  Case, punctuation and
Unicode form are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """ARRAY<STRING> of the tokens of ``line``."""
    trimmed = F.regexp_replace(line, " +\\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
