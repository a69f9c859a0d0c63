"""Tokenize texts into templates, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcube.llm.arrays import chain, mix64
from barcube.llm.text import (
    DIGIT,
    LOWER,
    MARK,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    Characters,
    Words,
    code_points,
)

WORD, NUMBER, NAME, UNIT = range(4)
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))

# Spelled-out numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen"""
# Units of length, weight, volume, time, speed, currency and proportion.
UNIT_WORDS = """mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph cent cents dollar dollars euro euros yen rupee rupees percent degree degrees"""
UNIT_SIGNS = "$€£¥₹%°"
# Stop words that are never treated as names, even when capitalised.
FUNCTION_WORDS = """a an the this that these those each every all some he she it we you they his her its our
    their and or but if then so as at by for from in of on to with how what when where which who why is are"""
# Sentence boundary characters, after which a capital letter does not imply a name.
_SENTENCE_BREAKS = '.!?:"“„«(¡¿…。\n'


def _hash_words(vocabulary: str) -> np.ndarray:
    return Words(Characters(pa.array([vocabulary]))).hashes


_NUMBERS, _UNITS, _FUNCTION_WORDS = map(
    _hash_words, (NUMBER_WORDS, UNIT_WORDS, FUNCTION_WORDS)
)


@dataclass(frozen=True)
class TemplateView:
    """A batch of texts represented as a sequence of words and slots."""

    hashes: np.ndarray
    """Hash of each word, or the typed placeholder hash for a slot."""
    starts: np.ndarray
    """Index of the first token of each word or slot, followed by the total token count."""
    text_of: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    """Hash of the tokens that fill each of the `slots`."""


@dataclass(frozen=True)
class Templates:
    tokens: Words
    """Lowercased tokens, excluding punctuation."""
    types: np.ndarray
    capitalised: np.ndarray
    """Indices of tokens capitalised like names, including those at the start of a sentence."""

    def readings(self) -> list[TemplateView]:
        """Return three views: without slots, with slots from `types`, and with `capitalised` words as names too."""
        inferred_types = self.types.copy()
        inferred_types[self.capitalised[self.types[self.capitalised] == WORD]] = NAME
        return [
            self._read_as(types)
            for types in (np.full_like(self.types, WORD), self.types, inferred_types)
        ]

    def _read_as(self, types: np.ndarray) -> TemplateView:
        """Build a view, merging consecutive names or numbers separated by one space or hyphen into one slot."""
        tokens = self.tokens
        slot_tokens = np.flatnonzero(types)
        separators = tokens.starts[slot_tokens] - 1
        continues_slot = (tokens.ends[slot_tokens - 1] == separators) & np.isin(
            tokens.characters.codes[separators], code_points(" -")
        )
        continues_slot &= (types[slot_tokens] == types[slot_tokens - 1]) & (
            types[slot_tokens] != UNIT
        )

        is_start = np.ones(len(tokens) + 1, bool)
        is_start[slot_tokens[continues_slot]] = False
        starts = np.flatnonzero(is_start)
        slot_starts = slot_tokens[~continues_slot]
        hashes = tokens.hashes[starts[:-1]]
        slots = starts.searchsorted(slot_starts)
        hashes[slots] = _PLACEHOLDERS[types[slot_starts]]
        values = np.add.reduceat(
            tokens.hashes[slot_tokens], np.flatnonzero(~continues_slot)
        )
        return TemplateView(
            hashes,
            starts,
            tokens.text_of[starts[:-1]],
            starts.searchsorted(tokens.bounds),
            slots,
            values,
        )


def canonicalize(texts: pa.Array) -> Templates:
    """Tokenize texts and identify their slots.

    A number may contain periods and commas, and ends where letters begin, as in `3.5km`. A capitalised
    word is an unambiguous name if it appears mid-sentence at least once in the same text.
    """
    characters = Characters(texts)
    kinds, codes = characters.kinds, characters.codes
    symbol_positions = np.flatnonzero(
        (kinds == PUNCTUATION) | (kinds == SYMBOL) | (codes == ord("\n"))
    )

    def find_positions(symbols: str) -> np.ndarray:
        return symbol_positions[np.isin(codes[symbol_positions], code_points(symbols))]

    is_numeric = kinds == DIGIT
    separators = find_positions(".,")
    unit_signs = find_positions(UNIT_SIGNS)
    is_numeric[separators] = is_numeric[separators - 1] & is_numeric[separators + 1]
    word_mask = (kinds >= MARK) | is_numeric
    breaks = is_numeric != np.roll(is_numeric, 1)
    word_mask[unit_signs] = breaks[unit_signs] = breaks[unit_signs + 1] = True
    tokens = Words(characters, word_mask, breaks)

    types = np.full(len(tokens), WORD, np.uint8)
    first_char_kinds = kinds[tokens.starts]
    capitalised = np.flatnonzero(first_char_kinds == UPPER)
    capitalised = capitalised[kinds[tokens.starts[capitalised] + 1] == LOWER]
    capitalised = capitalised[~_is_in(tokens.hashes[capitalised], _FUNCTION_WORDS)]
    types[_unambiguous_names(tokens, capitalised, find_positions(_SENTENCE_BREAKS))] = (
        NAME
    )
    vocab_matches = np.flatnonzero(
        _is_in(tokens.hashes, np.concatenate([_NUMBERS, _UNITS]))
    )
    types[vocab_matches] = np.where(
        _is_in(tokens.hashes[vocab_matches], _NUMBERS), NUMBER, UNIT
    )
    types[first_char_kinds == DIGIT], types[first_char_kinds == SYMBOL] = NUMBER, UNIT
    return Templates(tokens, types, capitalised)


def _unambiguous_names(
    tokens: Words, capitalised: np.ndarray, sentence_breaks: np.ndarray
) -> np.ndarray:
    is_sentence_start = np.zeros(len(tokens) + 1, bool)
    is_sentence_start[np.append(0, tokens.starts.searchsorted(sentence_breaks))] = True
    word_text_keys = chain(
        tokens.hashes[capitalised], tokens.text_of[capitalised].view(np.uint64)
    )
    return capitalised[
        _is_in(word_text_keys, word_text_keys[~is_sentence_start[capitalised]])
    ]


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(hashes), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
