"""Text normalization for comparing names and addresses by equality."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Latin transliteration of the Russian alphabet.
_CYRILLIC_TO_LATIN = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "e",
    "ж": "zh",
    "з": "z",
    "и": "i",
    "й": "i",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ы": "y",
    "ь": "",
    "э": "e",
    "ю": "yu",
    "я": "ya",
}

# Accented letters of the Latin blocks, mapped to their ASCII base letter by Unicode NFD decomposition.
_ACCENTED_TO_ASCII = {
    letter: plain
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}

# Latin letters with no Unicode decomposition, mapped to their usual ASCII spelling.
_SPECIAL_LATIN_TO_ASCII = {
    "æ": "ae",
    "đ": "d",
    "ð": "d",
    "ħ": "h",
    "ı": "i",
    "ł": "l",
    "ø": "o",
    "œ": "oe",
    "ß": "ss",
    "þ": "th",
}


def normalize_case(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Normalize text to single-spaced lowercase words, stripping accents and punctuation and transliterating Cyrillic.

    Other scripts are not transliterated. Text with no letters or digits becomes an empty string.
    """
    replacements = _ACCENTED_TO_ASCII | _SPECIAL_LATIN_TO_ASCII | _CYRILLIC_TO_LATIN
    single_char_map = {
        letter: latin for letter, latin in replacements.items() if len(latin) == 1
    }
    normalized = F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}+", ""),
        "".join(single_char_map),
        "".join(single_char_map.values()),
    )
    for letter, latin in replacements.items():
        if letter not in single_char_map:
            normalized = F.replace(normalized, F.lit(letter), F.lit(latin))
    return F.trim(F.regexp_replace(normalized, r"[^\p{L}\p{N}]+", " "))


def deletion_variant_hashes(text: str) -> Column:
    """Return the hashes of a column's text and of each of its single-character deletion variants.

    Two strings share a hash if one character was deleted, inserted, substituted or moved.
    """
    hashes = F.transform(
        F.sequence(F.lit(1), F.length(text) + 1),
        lambda position: F.xxhash64(F.overlay(text, F.lit(""), position, 1)),
    )
    return F.array_distinct(hashes)
