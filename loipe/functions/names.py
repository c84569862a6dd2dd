"""Normalization and transliteration of athlete names for matching spelling variants."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from loipe.functions import ColumnOrName

# Uppercase Cyrillic to Latin mapping, following ISO 9 without diacritics.
_CYRILLIC = dict(
    zip("АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯ", "ABVGDEEZZIJKLMNOPRSTUFHCCSSYEUA")
)
# Uppercase Latin letters with a stroke, which have no Unicode decomposition.
_STROKED = {"Ø": "O", "Đ": "D", "Ł": "L"}
# Accented uppercase Latin letters mapped to their NFD base letters.
_ACCENTED = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_uppercase
}
_TO_LATIN = _CYRILLIC | _STROKED | _ACCENTED


def normalize_name(name: ColumnOrName) -> Column:
    """Remove spaces and convert a-z to uppercase, leaving other characters unchanged."""
    return F.translate(name, string.ascii_lowercase + " ", string.ascii_uppercase)


def transliterate_name(name: ColumnOrName) -> Column:
    """Strip non-letters and transliterate to unaccented uppercase Latin where possible."""
    letters = F.regexp_replace(F.upper(name), r"[\P{L}ЪЬ]+", "")
    return F.translate(letters, "".join(_TO_LATIN), "".join(_TO_LATIN.values()))
