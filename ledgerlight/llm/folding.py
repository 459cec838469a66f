"""Normalize common text obfuscations: case, homoglyphs, leetspeak and invisible characters."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ledgerlight.llm.texts import from_code_points, to_code_points, map_code_points

# Maps each Latin letter to its Cyrillic, Greek and small-capital homoglyphs.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сϲᴄ",
    "d": "ԁᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһΗʜ",
    "i": "іιıɪ",
    "j": "јϳᴊ",
    "k": "кκᴋ",
    "l": "ӏʟ",
    "m": "мΜᴍ",
    "n": "Νηɴ",
    "o": "оοᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уΥγʏ",
    "z": "Ζᴢ",
}
HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Leetspeak substitutions. Symbols map to letters only when they are not at the end of a word.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a"}
SPACE, INVISIBLE = ord(" "), 0


class NormalizedTexts(NamedTuple):
    """Texts concatenated into one string, with one space before each word and one after each text."""

    text: str
    offsets: np.ndarray
    n_words: np.ndarray


def normalize_texts(texts: Sequence[str]) -> NormalizedTexts:
    """Normalize texts to plain lowercase words. Accents are kept because they distinguish words in many languages."""
    points, offsets = to_code_points(
        [f" {unicodedata.normalize('NFKC', text)} " for text in texts]
    )
    points = map_code_points(points, _normalize_char)
    invisible_indices = np.flatnonzero(points == INVISIBLE)
    points = np.delete(points, invisible_indices)
    offsets = offsets - np.searchsorted(invisible_indices, offsets)

    symbol_indices = np.flatnonzero(points < 0)
    run_ends = symbol_indices[points[symbol_indices + 1] > 0]
    ends_word = points[run_ends[np.searchsorted(run_ends, symbol_indices)] + 1] == SPACE
    points[symbol_indices] = np.where(ends_word, SPACE, -points[symbol_indices])

    is_space = points == SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    points = points[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return NormalizedTexts(
        from_code_points(points),
        offsets,
        np.diff(np.searchsorted(np.flatnonzero(points == SPACE), offsets)) - 1,
    )


def _normalize_char(character: str) -> int:
    """Return the normalized code point, negated for leetspeak symbols, whose mapping depends on what follows."""
    if character in LEET_SYMBOLS:
        return -ord(LEET_SYMBOLS[character])
    category = unicodedata.category(character)
    lower = character.lower()[0]
    if category == "Cf":
        return INVISIBLE
    if category[0] not in "LMN":
        return SPACE
    return ord(
        HOMOGLYPH_TO_LATIN.get(character)
        or HOMOGLYPH_TO_LATIN.get(lower)
        or LEET_DIGITS.get(lower, lower)
    )
