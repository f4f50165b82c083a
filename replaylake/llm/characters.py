"""Lookup table for vectorised classification of code points by Unicode script."""

import sys
from functools import cache

import numpy as np
import regex

NO_LETTER = "none"
OTHER_SCRIPT = "other"

# Regex character classes by script. Scripts that are used together share one name.
_SCRIPT_CLASSES = {
    "latin": r"\p{Latin}",
    "greek": r"\p{Greek}",
    "cyrillic": r"\p{Cyrillic}",
    "hebrew": r"\p{Hebrew}",
    "arabic": r"\p{Arabic}",
    "devanagari": r"\p{Devanagari}",
    "thai": r"\p{Thai}",
    "hangul": r"\p{Hangul}",
    "han": r"\p{Han}\p{Hiragana}\p{Katakana}",
}

SCRIPTS = (NO_LETTER, *_SCRIPT_CLASSES, OTHER_SCRIPT)


@cache
def script_table() -> np.ndarray:
    """Return an array mapping each code point to its index in ``SCRIPTS``, or 0 for non-letters."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = codepoints.tobytes().decode("utf-32-le", "surrogatepass")

    def build_mask(character_class: str) -> np.ndarray:
        mask = np.zeros(len(codepoints), bool)
        for match in regex.finditer(f"[{character_class}]+", all_chars):
            mask[match.start() : match.end()] = True
        return mask

    table = np.full(len(codepoints), SCRIPTS.index(OTHER_SCRIPT), np.uint8)
    for script, character_class in _SCRIPT_CLASSES.items():
        table[build_mask(character_class)] = SCRIPTS.index(script)
    return table * build_mask(r"\p{L}")
