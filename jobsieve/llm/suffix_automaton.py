"""Build the suffix automaton of a reference text and parse other texts into its substrings."""

from typing import NamedTuple

import numpy as np

# A byte that never occurs in a text. It pads lanes and is not part of any phrase.
PADDING = 0


class Automaton(NamedTuple):
    """Transitions of the smallest automaton that reads every substring of a text from state 0."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    text_bytes: int


def build_automaton(text: bytes) -> Automaton:
    """Build the suffix automaton with the online algorithm of Blumer et al.

    The result has fewer than two states and three transitions per byte.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    triples = [
        (source, *edge)
        for source, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return Automaton(*np.array(triples, np.int32).reshape(-1, 3).T, len(text))


def count_phrases(automaton: Automaton, lanes: np.ndarray) -> np.ndarray:
    """Count the phrases in each lane (a column of bytes), parsing all lanes in lockstep.

    A phrase is the longest prefix of the remaining input that occurs in the reference text, or a
    single byte if there is no match.
    """
    alphabet = np.unique(automaton.symbols)
    n_columns = len(alphabet) + 2
    byte_to_column = np.ones(256, np.int32)
    byte_to_column[PADDING], byte_to_column[alphabet] = 0, np.arange(2, n_columns)

    # Each entry is twice the next state's row offset, plus one if a new phrase starts. A missing
    # transition ends the phrase, so every row defaults to the entries of state 0.
    sources = automaton.sources
    columns = byte_to_column[automaton.symbols]
    entries = 2 * n_columns * automaton.targets
    default_row = np.minimum(np.arange(n_columns, dtype=np.int32), 1)
    default_row[columns[sources == 0]] += entries[sources == 0]
    transition_table = np.tile(default_row, automaton.targets.max(initial=0) + 1)
    transition_table[sources * n_columns + columns] = entries + (sources == 0)

    row_offsets, phrase_counts = np.zeros((2, lanes.shape[1]), np.int32)
    for symbols in lanes:
        next_entries = transition_table.take(row_offsets + byte_to_column.take(symbols))
        phrase_counts += next_entries & 1
        row_offsets = next_entries >> 1
    return phrase_counts
