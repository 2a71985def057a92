r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of the standard pattern for byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, which encodes the limited lookahead that the pattern needs. Each class defines
a transition function of a small finite automaton. Function composition is associative, so the state at every
character can be computed with a vectorized prefix scan instead of a sequential loop over the text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.support.arrays import to_binary_array

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Suffixes that may follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    SPACE = 3
    LAST_BLANK = 4  # U+0020 followed by non-whitespace
    LAST_SPACE = 5  # Any other whitespace followed by non-whitespace
    APOSTROPHE_OF_ONE = 6  # Apostrophe followed by a one-letter contraction suffix
    APOSTROPHE_OF_TWO = 7


class State(IntEnum):
    CLOSED = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    SPACES = 4
    AFTER_BLANK = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


_START_STATE_BY_CLASS = {
    CharClass.OTHER: State.OTHERS,
    CharClass.LETTER: State.LETTERS,
    CharClass.NUMBER: State.NUMBERS,
    CharClass.SPACE: State.SPACES,
    CharClass.LAST_BLANK: State.AFTER_BLANK,
    CharClass.LAST_SPACE: State.CLOSED,
    CharClass.APOSTROPHE_OF_ONE: State.ONE_TO_GO,
    CharClass.APOSTROPHE_OF_TWO: State.TWO_TO_GO,
}
_END_OF_TEXT = len(CharClass)


def _next_state(state: State, char_class: CharClass) -> State | None:
    """Return the next state if the character extends the current piece, or None if it starts a new one."""
    if state in (State.ONE_TO_GO, State.TWO_TO_GO):
        return State.CLOSED if state == State.ONE_TO_GO else State.ONE_TO_GO
    if char_class in (CharClass.LAST_BLANK, CharClass.LAST_SPACE):
        return None
    run_state = (
        State.OTHERS
        if char_class in (CharClass.APOSTROPHE_OF_ONE, CharClass.APOSTROPHE_OF_TWO)
        else _START_STATE_BY_CLASS[char_class]
    )
    return run_state if state in (run_state, State.AFTER_BLANK) else None


class _Automaton:
    """Lookup tables over all reachable transition functions. The lowest function ids match the character classes."""

    def __init__(self) -> None:
        transitions = [
            [_next_state(state, char_class) for state in State]
            for char_class in CharClass
        ]
        functions = [
            tuple(
                _START_STATE_BY_CLASS[char_class] if target is None else target
                for target in transitions[char_class]
            )
            for char_class in CharClass
        ]
        functions.append((State.CLOSED,) * len(State))
        base_functions = list(functions)
        for first in functions:
            functions.extend(
                {tuple(second[state] for state in first) for second in base_functions}
                - set(functions)
            )
        function_ids = {function: i for i, function in enumerate(functions)}

        self._count = len(functions)
        composed = [
            function_ids[tuple(second[state] for state in first)]
            for first in functions
            for second in functions
        ]
        self._composed = np.array(composed, np.uint16)
        self._opens = np.array(
            [
                transitions[char_class][function[State.CLOSED]] is None
                for function in functions
                for char_class in CharClass
            ]
        )

    def opens_piece(
        self, char_classes: np.ndarray, text_ends: np.ndarray
    ) -> np.ndarray:
        function_ids = np.concatenate(
            [[_END_OF_TEXT], char_classes], dtype=np.uint16, casting="unsafe"
        )
        function_ids[text_ends] = _END_OF_TEXT
        return self._opens.take(
            self._scan(function_ids[:-1]) * len(CharClass) + char_classes
        )

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Return the composition of each prefix: compose adjacent pairs, recurse, then fill in the even positions."""
        if len(function_ids) < 2:
            return function_ids
        prefixes = function_ids.copy()
        prefixes[1::2] = self._scan(
            self._composed.take(function_ids[:-1:2] * self._count + function_ids[1::2])
        )
        prefixes[2::2] = self._composed.take(
            prefixes[1:-1:2] * self._count + function_ids[2::2]
        )
        return prefixes


@cache
def _get_automaton() -> _Automaton:
    return _Automaton()


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to a class. Letters and numbers use Arrow's Unicode tables, which are newer than Python's."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(_character_starts(data), len(data))
    ).cast(pa.large_string())
    char_classes = np.full(len(characters), CharClass.OTHER, np.uint8)
    char_classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
        CharClass.LETTER
    )
    char_classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        CharClass.NUMBER
    )
    char_classes[[ord(character) for character in WHITE_SPACE]] = CharClass.SPACE
    return char_classes


def _classify_code_points(code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. Lookahead never crosses a text boundary."""
    char_classes = _build_char_class_table().take(code_points)
    is_space = char_classes == CharClass.SPACE
    is_last_space = np.append(is_space[:-1] & ~is_space[1:], False)
    is_last_space[text_ends - 1] = False
    last_space_idx = np.flatnonzero(is_last_space)
    char_classes[last_space_idx] = np.where(
        code_points[last_space_idx] == ord(" "),
        CharClass.LAST_BLANK,
        CharClass.LAST_SPACE,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        text_ends[np.searchsorted(text_ends, apostrophes, side="right")] - apostrophes
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        char_classes[matches] = (
            CharClass.APOSTROPHE_OF_ONE
            if len(suffix) == 1
            else CharClass.APOSTROPHE_OF_TWO
        )
    return char_classes


def find_piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the piece boundaries in ``data``, which must hold concatenated valid UTF-8 texts."""
    starts = _character_starts(data)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    text_ends = np.searchsorted(starts, text_bounds[1:])
    return np.append(
        starts[
            _get_automaton().opens_piece(
                _classify_code_points(code_points, text_ends), text_ends
            )
        ],
        len(data),
    )


def iter_piece_bounds(
    data: np.ndarray, text_bounds: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Run ``find_piece_bounds`` on consecutive chunks of about ``chunk_size`` bytes to limit memory use on long texts.

    A chunk boundary can only affect the last two pieces before it, so those are rescanned with the next chunk.
    """
    start, window_size = 0, chunk_size
    while start < len(data):
        end = min(start + window_size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        bounds = start + find_piece_bounds(
            data[start:end], np.unique(np.clip(text_bounds, start, end)) - start
        )
        final_bounds = bounds if end == len(data) else bounds[:-2]
        if len(final_bounds) > 1:
            yield final_bounds
            start, window_size = final_bounds[-1], chunk_size
        else:
            window_size *= 2
