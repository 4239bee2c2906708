"""Text normalisation and tokenisation for term statistics.

Cleaning maps only ASCII ``A-Z`` to lower case (``translate`` rather than ``lower``, which
would also fold letters such as the Kelvin sign into ASCII), trims spaces, and replaces
every run of characters other than ``a-z`` and ``0-9`` with one space. Accented and
non-Latin letters therefore separate words: ``café`` becomes ``caf``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.strings import col_of

# ASCII upper-case letters and their lower-case forms, in alphabet order.
ASCII_UPPER = string.ascii_uppercase
ASCII_LOWER = string.ascii_lowercase


def clean_text(c: str | Column) -> Column:
    """Lower-case ASCII letters, trim spaces, collapse non-alphanumeric runs to one space."""
    lowered = F.translate(col_of(c), ASCII_UPPER, ASCII_LOWER)
    return F.regexp_replace(F.btrim(lowered, F.lit(" ")), "[^a-z0-9]+", " ")


def text_tokens(c: str | Column) -> Column:
    """Kept tokens straight from raw text: one pass finds every longer word and lone digit."""
    lowered = F.translate(col_of(c), ASCII_UPPER, ASCII_LOWER)
    return F.regexp_extract_all(lowered, F.lit("[a-z0-9]{2,}|[0-9]"), F.lit(0))


# The same tokens from UTF-8 bytes inside a task: ``text.translate(WORD_BYTES).split()`` without
# ``LETTERS``. ASCII letters become lower case, digits stay, and all other bytes become spaces.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else ord(" ") for b in range(256))
LETTERS = frozenset(c.encode() for c in ASCII_LOWER)
