"""Words and white space, as every operator of this package reads them."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
words_of = re.compile(WORD_PATTERN).findall


def without_white_space(text: Column) -> Column:
    """The text with every white-space character deleted, null as empty."""
    text = F.coalesce(text, F.lit(""))
    for ch in WHITE_SPACE:
        text = F.replace(text, F.lit(ch), F.lit(""))
    return text
