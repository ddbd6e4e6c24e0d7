r"""Vectorised pre-tokenisation for byte-level BPE.

Pre-tokens are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is classified with two code points of lookahead, and each class defines a transition
function of a finite-state machine. Function composition is associative, so a parallel prefix scan
computes the state at every position. A lookup by state and class then marks pre-token starts.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# BLANK is whitespace followed by more whitespace or the end of the text. The last whitespace before
# other text is LEAD if it is a plain space, otherwise LONE_BLANK. The quote classes are apostrophes
# that may start a contraction suffix.
LETTER, NUMBER, OTHER, BLANK, LEAD, LONE_BLANK, SHORT_QUOTE, LONG_QUOTE = CLASSES = (
    range(8)
)
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, LED, ONE_TO_GO, TWO_TO_GO = STATES = range(8)

SHORT_SUFFIXES = ("s", "t", "m", "d")
LONG_SUFFIXES = ("re", "ve", "ll")
# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
SURROGATES = slice(0xD800, 0xE000)


def find_pretoken_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return pre-token byte offsets for concatenated UTF-8 texts, including 0 and the end."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[np.searchsorted(offsets, text_offsets)] = True
    # Reset to CLOSED at the start of each text, so no state carries over from the previous one.
    symbols = (
        _classify_code_points(code_points, is_text_start)
        + np.uint8(len(CLASSES)) * is_text_start[:-2]
    )
    symbol_functions, composition_table, constant_states, boundary_table = (
        _build_state_machine()
    )

    functions, stride = symbol_functions[symbols], 1
    while (states := constant_states[functions]).min(initial=0) < 0:
        functions[stride:] = _look_up(
            composition_table, functions[:-stride], functions[stride:]
        )
        stride *= 2
    return offsets[
        np.append(_look_up(boundary_table, np.roll(states, 1), symbols), True)
    ]


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    classes = _build_class_table()[code_points]
    is_whitespace = classes == BLANK
    run_ends = np.flatnonzero(
        is_whitespace & ~np.roll(is_whitespace, -1) & ~is_text_start[1:-1]
    )
    classes[run_ends] = np.where(code_points[run_ends] == ord(" "), LEAD, LONE_BLANK)

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for char_class, suffixes in (
        (SHORT_QUOTE, SHORT_SUFFIXES),
        (LONG_QUOTE, LONG_SUFFIXES),
    ):
        for suffix in suffixes:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            classes[matches] = char_class
    return classes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a pre-token."""
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (ONE_TO_GO if state == TWO_TO_GO else CLOSED), False
    if char_class in (SHORT_QUOTE, LONG_QUOTE) and state not in (OTHERS, LED):
        return (ONE_TO_GO if char_class == SHORT_QUOTE else TWO_TO_GO), True
    if char_class in (LEAD, LONE_BLANK):
        return (LED if char_class == LEAD else CLOSED), True
    if char_class == BLANK:
        return BLANKS, state != BLANKS
    next_state = {LETTER: LETTERS, NUMBER: NUMBERS}.get(char_class, OTHERS)
    return next_state, state not in (next_state, LED)


@cache
def _build_state_machine() -> tuple[np.ndarray, ...]:
    """Build lookup tables over the numbered transition functions, closed under composition.

    The tables hold each symbol's function, the composition of each pair of functions, the end state
    of each constant function (-1 for others), and whether a symbol starts a pre-token in a state.
    """
    transitions = np.array(
        [
            [
                _transition(CLOSED if is_text_start else state, char_class)
                for state in STATES
            ]
            for is_text_start in (False, True)
            for char_class in CLASSES
        ]
    )
    symbol_functions = [tuple(row) for row in transitions[:, :, 0].tolist()]
    functions = list(dict.fromkeys(symbol_functions))
    for first in functions:
        composed = (
            tuple(second[state] for state in first) for second in symbol_functions
        )
        functions += [
            function
            for function in dict.fromkeys(composed)
            if function not in functions
        ]
    composition_table = [
        [
            functions.index(tuple(second[state] for state in first))
            for second in functions
        ]
        for first in functions
    ]
    return (
        np.array(
            [functions.index(function) for function in symbol_functions], np.uint8
        ),
        np.array(composition_table, np.uint8),
        np.array(
            [
                end_states[0] if len(set(end_states)) == 1 else -1
                for end_states in functions
            ],
            np.int8,
        ),
        np.ascontiguousarray(transitions[:, :, 1].T, bool),
    )


@cache
def _build_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[SURROGATES] = 0
    characters = pa.array(code_points.view("<U1"))
    table = np.full(len(code_points), OTHER, np.uint8)
    table[pc.utf8_is_alpha(characters).to_numpy(False)] = LETTER
    table[pc.utf8_is_numeric(characters).to_numpy(False)] = NUMBER
    table[list(WHITE_SPACE)] = BLANK
    return table


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``table[rows, columns]``; flat indexing is several times faster for uint8 indices."""
    return table.ravel().take(
        rows.astype(np.uint16) * np.uint16(table.shape[1]) + columns
    )
