r"""Pre-tokenize text into pieces for byte-level BPE, without a regular expression.

The pieces are the matches of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class that accounts for the pattern's lookahead. Each class defines a
transition function of a small finite-state machine. Function composition is associative, so the
state after every character is computed by a vectorized prefix scan instead of a per-character loop.
"""

import numpy as np

from jobsieve.llm.code_points import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    build_class_table,
    from_utf8,
)

# Lookahead classes: the last whitespace before other text, and the apostrophe of a contraction.
_CLASSES = range(8)
_LEADING_SPACE, _LONE_SPACE, _SHORT_CONTRACTION, _LONG_CONTRACTION = _CLASSES[4:]

# Each state is named after the class that transitions into it. No piece is open after a lone space.
# The short and long contraction states expect one and two more letters, respectively.
_STATES = _CLASSES
_CLOSED = _LONE_SPACE

_CONTRACTIONS = {
    _SHORT_CONTRACTION: ("s", "t", "m", "d"),
    _LONG_CONTRACTION: ("re", "ve", "ll"),
}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a character of this class starts a new piece."""
    if char_class == LETTER and state in _CONTRACTIONS:
        return (_SHORT_CONTRACTION if state == _LONG_CONTRACTION else _CLOSED), False
    if char_class in _CONTRACTIONS and state in (OTHER, _LEADING_SPACE):
        return OTHER, False
    if char_class in (LETTER, NUMBER, OTHER):
        return char_class, state not in (char_class, _LEADING_SPACE)
    return char_class, not char_class == state == SPACE


class PreTokenizer:
    def __init__(self) -> None:
        self._classes = build_class_table()
        class_transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        # Constant functions come first, so each one's index equals the state it returns.
        transitions = [(state,) * len(_STATES) for state in _STATES]
        transitions += [func for func in class_transitions if func not in transitions]
        for first in transitions:
            transitions += sorted(
                {_compose_transitions(first, second) for second in class_transitions}
                - set(transitions)
            )

        def get_transition_ids(funcs: list[tuple[int, ...]]) -> np.ndarray:
            return np.array([transitions.index(func) for func in funcs], np.uint16)

        self._count = len(transitions)
        self._of_class = get_transition_ids(class_transitions)
        self._composed = get_transition_ids(
            [
                _compose_transitions(first, second)
                for first in transitions
                for second in transitions
            ]
        )
        self._starts = np.array(
            [
                _transition(state, char_class)[1]
                for state in _STATES
                for char_class in _CLASSES
            ]
        )

    def piece_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte bounds of the pieces in a buffer of concatenated UTF-8 texts."""
        code_points, byte_bounds = from_utf8(data)
        text_bounds = np.unique(np.searchsorted(byte_bounds, bounds))
        text_starts = text_bounds[:-1]
        char_classes = self._classify(code_points, text_bounds)
        prev_states = np.roll(self._scan(char_classes, text_starts), 1)
        prev_states[text_starts] = _CLOSED
        return byte_bounds[
            np.append(
                self._starts.take(prev_states * len(_CLASSES) + char_classes), True
            )
        ]

    def _classify(self, code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        is_last_space = (char_classes == SPACE) & np.roll(char_classes != SPACE, -1)
        is_last_space[text_bounds[1:] - 1] = False
        last_spaces = np.flatnonzero(is_last_space)
        char_classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), _LEADING_SPACE, _LONE_SPACE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            text_bounds[np.searchsorted(text_bounds, apostrophes, "right")]
            - apostrophes
        )
        for char_class, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes:
                matches = apostrophes[remaining_chars > len(suffix)]
                for offset, letter in enumerate(suffix, 1):
                    matches = matches[code_points[matches + offset] == ord(letter)]
                char_classes[matches] = char_class
        return char_classes

    def _scan(self, char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each character. Spans double until all transitions are constant."""
        transition_ids = self._of_class.take(char_classes)
        transition_ids[text_starts] = self._composed[
            _CLOSED * self._count + transition_ids[text_starts]
        ]
        span = 1
        while transition_ids.max(initial=0) >= len(_STATES):
            pairs = transition_ids[:-span] * self._count + transition_ids[span:]
            transition_ids[span:] = self._composed.take(pairs)
            span *= 2
        return transition_ids


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
