"""Names compared without accents, case and extra white space."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters of the alphabets up to U+2FFF that decompose into one letter and accents, with that letter.
_PLAIN = {c: base for c in map(chr, range(0xC0, 0x3000))
          if len(base := "".join(x for x in unicodedata.normalize("NFD", c) if not unicodedata.combining(x))) == 1 and base != c}
_SPACE = r"[\s\u0085\p{Z}]+"


def without_accents(text: Column | str) -> Column:
    """``text`` without accents, whether they are part of a letter or follow it."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.translate(text, "".join(_PLAIN), "".join(_PLAIN.values())), r"\p{M}+", "")


def plain_name(text: Column | str) -> Column:
    """Lower case, without accents and outer white space, inner white space as single spaces."""
    return F.trim(F.regexp_replace(F.lower(without_accents(text)), _SPACE, " "))


def readable_name(street: Column | str) -> Column:
    """A feed street in the style of the alias file: upper case without accents, dots, extra spaces and the carriageway behind ' - '."""
    plain = F.regexp_replace(F.regexp_replace(without_accents(street), r"\.", ""), _SPACE, " ")
    return F.upper(F.substring_index(F.trim(plain), " - ", 1))
