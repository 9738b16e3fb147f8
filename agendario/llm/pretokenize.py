"""Regex-free pre-tokenization equivalent to the standard byte-level BPE split pattern.

A pre-token is an English contraction, a run of letters, digits or other symbols with an optional
leading space, or a run of whitespace. Whether a character starts a pre-token depends on its class
and the state of a small finite-state machine. Each character defines a state transition function.
Function composition is associative, so one prefix scan computes every state in a batch.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from agendario.llm.batches import split_at_offsets

# The code points with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]

# Contraction suffixes, excluding the apostrophe.
SHORT_CONTRACTIONS = ("s", "t", "m", "d")
LONG_CONTRACTIONS = ("re", "ve", "ll")


class CharClass(IntEnum):
    """Character classes. The last four depend on lookahead."""

    LETTER = 0
    NUMBER = 1
    SYMBOL = 2
    BLANK = 3
    LAST_SPACE = 4
    LAST_BLANK = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class State(IntEnum):
    """Input that the current pre-token can still accept.

    The first four states are runs of the ``CharClass`` with the same value.
    """

    LETTERS = 0
    NUMBERS = 1
    SYMBOLS = 2
    BLANKS = 3
    ANY_RUN = 4
    ONE_LETTER = 5
    TWO_LETTERS = 6
    NOTHING = 7


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if char_class == CharClass.LETTER and state == State.TWO_LETTERS:
        return State.ONE_LETTER, False
    if char_class == CharClass.LETTER and state == State.ONE_LETTER:
        return State.NOTHING, False
    if char_class == CharClass.LAST_SPACE:
        return State.ANY_RUN, True
    if char_class == CharClass.LAST_BLANK:
        return State.NOTHING, True
    if char_class in (CharClass.SHORT_CONTRACTION, CharClass.LONG_CONTRACTION):
        if state in (State.SYMBOLS, State.ANY_RUN):
            return State.SYMBOLS, False
        return (
            State.ONE_LETTER
            if char_class == CharClass.SHORT_CONTRACTION
            else State.TWO_LETTERS
        ), True
    return State(char_class), state not in (State(char_class), State.ANY_RUN)


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their byte offsets, including the end offset."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


@cache
def all_characters() -> pa.Array:
    """Return every code point as a string, in order, with surrogates replaced by NUL."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return split_at_offsets(data, decode_code_points(data)[1]).cast(pa.large_string())


@cache
def character_classes() -> np.ndarray:
    """Return the context-independent character class of every code point."""
    classes = np.full(0x110000, CharClass.SYMBOL, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(all_characters()))] = CharClass.LETTER
    classes[np.asarray(pc.utf8_is_numeric(all_characters()))] = CharClass.NUMBER
    classes[WHITESPACE_CODE_POINTS] = CharClass.BLANK
    return classes


class PreTokenizer:
    """Table-driven state machine that precomputes the small set of composed transitions."""

    def __init__(self, classes: np.ndarray) -> None:
        self._classes = classes
        steps = [
            tuple(_transition(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        resets = [(state,) * len(State) for state in State]
        transitions = list(dict.fromkeys(resets + steps))
        for transition in transitions:
            transitions.extend(
                {_compose_transitions(transition, step) for step in steps}.difference(
                    transitions
                )
            )
        ids = {transition: index for index, transition in enumerate(transitions)}

        self._of_class = np.array([ids[step] for step in steps], np.uint8)
        self._reset = ids[resets[State.NOTHING]]
        self._products = np.zeros((len(transitions), 256), np.uint8)
        for first, second in product(transitions, repeat=2):
            self._products[ids[first], ids[second]] = ids[
                _compose_transitions(first, second)
            ]
        self._starts = np.zeros((len(transitions), 256), bool)
        for prefix, char_class in product(transitions, CharClass):
            self._starts[ids[prefix], char_class] = _transition(
                prefix[State.NOTHING], char_class
            )[1]

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return pre-token byte offsets for the texts in ``data`` delimited by ``text_offsets``."""
        code_points, byte_offsets = decode_code_points(data)
        last_char_indices = (
            np.searchsorted(byte_offsets, text_offsets[text_offsets > 0]) - 1
        )
        char_classes = self._classify(code_points, last_char_indices)
        transitions = self._of_class.take(char_classes)
        transitions[last_char_indices] = self._reset
        is_boundary = np.ones(len(byte_offsets), bool)
        is_boundary[1:-1] = _table_lookup(
            self._starts, self._scan(transitions)[:-1], char_classes[1:]
        )
        return byte_offsets[is_boundary]

    def _classify(
        self, code_points: np.ndarray, last_char_indices: np.ndarray
    ) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        lookahead = np.roll(code_points, -1)
        lookahead[last_char_indices] = ord(" ")

        is_whitespace = char_classes == np.uint8(CharClass.BLANK)
        is_run_end = is_whitespace & ~np.roll(is_whitespace, -1)
        is_run_end[last_char_indices] = False
        run_ends = np.flatnonzero(is_run_end)
        char_classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "),
            CharClass.LAST_SPACE,
            CharClass.LAST_BLANK,
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        first = lookahead[apostrophes]
        second = lookahead.take(apostrophes + 1, mode="clip")
        for suffix in SHORT_CONTRACTIONS:
            char_classes[apostrophes[first == ord(suffix)]] = (
                CharClass.SHORT_CONTRACTION
            )
        for char1, char2 in LONG_CONTRACTIONS:
            char_classes[
                apostrophes[(first == ord(char1)) & (second == ord(char2))]
            ] = CharClass.LONG_CONTRACTION
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix: combine adjacent pairs, scan them, then fill in even positions."""
        if len(transitions) < 2:
            return transitions
        pair_prefixes = self._scan(
            _table_lookup(self._products, transitions[:-1:2], transitions[1::2])
        )
        prefixes = transitions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = _table_lookup(
            self._products,
            pair_prefixes[: (len(transitions) - 1) // 2],
            transitions[2::2],
        )
        return prefixes


def _compose_transitions(
    first: tuple[State, ...], second: tuple[State, ...]
) -> tuple[State, ...]:
    return tuple(second[state] for state in first)


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return ``table[rows, columns]`` for a 256-column table, using a flat uint16 index."""
    return table.take(rows.astype(np.uint16) << 8 | columns)
