"""Free-text cleaning and tokenization."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column

# Explicitly listed characters compile to a single bitset lookup, which is twice as fast as ranges or classes.
_STRIP_PATTERN = "[" + re.escape("\r\n" + string.punctuation + string.digits) + "]+"
_WORD_SEPARATOR_PATTERN = r"[ \t\x0B\f]+"


def clean_tokens(text: ColumnOrName, newline: str = "") -> Column:
    """Split text into lowercase words, stripping ASCII punctuation and digits. Null yields an empty array.

    Line breaks are replaced by ``newline``. By default they are removed, which concatenates the
    adjacent words; pass ``" "`` to keep them separate.
    """
    text = as_column(text)
    if newline:
        text = F.replace(F.translate(text, "\r", "\n"), F.lit("\n"), F.lit(newline))
    cleaned = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _STRIP_PATTERN, ""))
    return F.array_remove(F.split(cleaned, _WORD_SEPARATOR_PATTERN), "")
