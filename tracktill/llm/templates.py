"""Tokenise texts into templates, masking numbers, names and units with typed placeholders."""

import unicodedata
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracktill.llm.arrays import (
    to_binary,
    classify_bytes,
    get_string_buffers,
    dictionary_encode,
    to_numpy_mask,
    lengths_to_offsets,
    index_in,
    mix64,
    hash_strings,
)

# English number words and common units of measure. Each group shares one placeholder.
SLOT_WORDS = {
    "number": """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty
        seventy eighty ninety hundred thousand million billion dozen""",
    "length": """mm cm m km ft mi millimeter centimeter meter kilometer millimetre centimetre metre
        kilometre inch inches foot feet yard mile""",
    "mass": "mg g kg lb oz milligram gram kilogram ton tonne ounce pound",
    "volume": "ml l milliliter liter millilitre litre cup pint quart gallon",
    "time": "sec min hr second minute hour day week month year",
    "speed": "mph kph kmh knot",
    "money": "$ € £ ¥ usd eur gbp cent dollar euro yen rupee",
    "temperature": "° degree celsius fahrenheit kelvin",
    "share": "% percent",
}

TOKEN_KINDS = ("word", "name", *SLOT_WORDS)
WORD, NAME, NUMBER = range(3)

GAP, LETTER, DIGIT, SIGN = range(4)


class Tokens(NamedTuple):
    """The tokens of a batch of texts, with text boundaries given by ``offsets``. Each token has a
    hash of its lowercase form, a kind, and start and stop byte offsets within its text.
    """

    values: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def template(self, masked_kinds: Collection[int]) -> np.ndarray:
        """Return the token hashes, replacing ``masked_kinds`` with one placeholder per kind."""
        placeholders = mix64(np.arange(1, len(TOKEN_KINDS) + 1, dtype=np.uint64))
        masked_indices = np.flatnonzero(
            np.isin(np.arange(len(TOKEN_KINDS)), list(masked_kinds))[self.kinds]
        )
        values = self.values.copy()
        values[masked_indices] = placeholders[self.kinds[masked_indices]]
        return values


def _classify_character(character: str) -> int:
    """Return the character class used for tokenisation.

    ``SIGN`` marks single-character tokens: currency, percent and degree signs, and East Asian wide
    letters, whose scripts are often written without spaces.
    """
    category = unicodedata.category(character)
    if category[0] in "LM":
        return SIGN if unicodedata.east_asian_width(character) == "W" else LETTER
    return (
        DIGIT
        if category[0] == "N"
        else SIGN if category == "Sc" or character in "%°" else GAP
    )


def _classify_tokens(tokens: pa.Array, lowercase_tokens: pa.Array) -> np.ndarray:
    """Return each token's kind as an index into ``TOKEN_KINDS``.

    Matches in ``SLOT_WORDS``, with or without a plural "s", take precedence. Any other capitalised
    word is a name, unless it is all uppercase.
    """
    kind_by_word = {
        word + suffix: TOKEN_KINDS.index(kind)
        for kind, words in SLOT_WORDS.items()
        for word in words.split()
        for suffix in (("", "s") if len(word) > 1 else ("",))
    }
    is_capitalised = to_numpy_mask(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(tokens, 0, 1))
    )
    kinds = np.where(
        is_capitalised & ~to_numpy_mask(pc.utf8_is_upper(tokens)), NAME, WORD
    )
    match_indices = index_in(lowercase_tokens, pa.array(list(kind_by_word)))
    return np.where(
        match_indices >= 0, np.array(list(kind_by_word.values()))[match_indices], kinds
    ).astype(np.uint8)


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words, numbers such as ``1,250.5`` or ``3/4``, and signs.

    Other punctuation acts as a delimiter and produces no tokens.
    """
    data, offsets = get_string_buffers(texts)
    classes = classify_bytes(data, _classify_character)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True

    between_digits = 1 + np.flatnonzero(
        (classes[:-2] == DIGIT) & (classes[2:] == DIGIT)
    )
    in_number = (
        np.isin(data[between_digits], list(b".,:/"))
        & ~is_boundary[between_digits]
        & ~is_boundary[between_digits + 1]
    )
    classes[between_digits[in_number]] = DIGIT
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    is_boundary[:-1] |= (classes == SIGN) & ((data & 0xC0) != 0x80)

    in_token = classes != GAP
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    stops = 1 + np.flatnonzero(is_boundary[1:] & in_token)
    codes, vocab = dictionary_encode(
        to_binary(data[in_token], lengths_to_offsets(stops - starts))
    )
    vocab = vocab.cast(pa.string())
    lowercase_vocab = pc.utf8_lower(vocab)
    kinds = _classify_tokens(vocab, lowercase_vocab)[codes]
    kinds[classes[starts] == DIGIT] = NUMBER
    token_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(token_offsets))
    casefolded_vocab = pc.replace_substring(lowercase_vocab, "ß", "ss")
    return Tokens(
        hash_strings(casefolded_vocab)[codes],
        kinds,
        starts - text_starts,
        stops - text_starts,
        token_offsets,
    )
