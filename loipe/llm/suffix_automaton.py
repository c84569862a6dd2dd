"""Suffix automaton construction (Blumer et al., 1985) and greedy parsing."""

from __future__ import annotations

import numpy as np

# Never occurs in UTF-8. Pads sequences to equal length without changing the parser state.
PADDING_BYTE = 0xFF


def build_transitions(text: bytes) -> np.ndarray:
    """Return (state, byte, next state) rows. Paths from state 0 spell the substrings of `text`."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy parse of each column of bytes, vectorised across columns.

    A phrase is the longest prefix of the remaining input that occurs in the automaton's text, or
    a single byte that does not occur in it.
    """
    alphabet = np.unique(edges[:, 1])
    width = len(alphabet) + 2
    symbols = np.full(256, width - 2, np.int32)
    symbols[alphabet], symbols[PADDING_BYTE] = np.arange(len(alphabet)), width - 1

    # An entry is twice the offset of the next state's row, plus 1 if the byte starts a new phrase.
    # The reset state has no edges: parsing starts there and returns there after an unknown byte.
    reset_state = edges[:, 2].max(initial=0) + 1
    root_edges = edges[edges[:, 0] == 0]
    fallback_row = np.full(width, 2 * width * reset_state + 1, np.int32)
    fallback_row[symbols[root_edges[:, 1]]] = 2 * width * root_edges[:, 2] + 1
    table = np.tile(fallback_row, (reset_state + 1, 1))
    table[edges[:, 0], symbols[edges[:, 1]]] = 2 * width * edges[:, 2]
    table[:, -1] = 2 * width * np.arange(reset_state + 1)

    entries = np.full(sequences.shape[1], 2 * width * reset_state, np.int32)
    phrase_counts = np.zeros_like(entries)
    for next_bytes in sequences:
        entries = table.take((entries >> 1) + symbols.take(next_bytes))
        phrase_counts += entries & 1
    return phrase_counts
