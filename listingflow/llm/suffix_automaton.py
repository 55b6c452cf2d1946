"""Build a suffix automaton from a language's reference text and use it to greedily cross-parse other text."""

from __future__ import annotations

import numpy as np

# This byte never occurs in UTF-8. It pads segments and is skipped during parsing.
PADDING_BYTE = 0xFF

_EDGE_DTYPE = np.dtype([("source", "<i4"), ("symbol", "u1"), ("target", "<i4")])
# Parses that start at different offsets almost always converge within this many bytes.
_WARMUP_BYTES = 64


def build_automaton(reference: bytes) -> bytes:
    """Return the packed edges of the minimal automaton whose paths from state 0 are the substrings of ``reference``."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, max_length: int) -> int:
        edges.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(edges) - 1

    for symbol in reference:
        state, last = last, add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return np.fromiter(
        ((state, *edge) for state, out in enumerate(edges) for edge in out.items()),
        _EDGE_DTYPE,
    ).tobytes()


def _build_transition_table(automaton: bytes) -> tuple[np.ndarray, bytes, int]:
    """Return the flat transition table, the byte-to-column mapping, and the state in which any byte starts a phrase.

    A state is represented by its row offset. Each entry holds the next state, with the lowest bit flagging a new phrase.
    """
    edges = np.frombuffer(automaton, _EDGE_DTYPE)
    alphabet = edges["symbol"][edges["source"] == 0]
    byte_to_column = np.zeros(256, np.uint8)
    byte_to_column[alphabet] = 2 + np.arange(len(alphabet))
    byte_to_column[PADDING_BYTE] = 1
    n_columns = len(alphabet) + 2
    reset_state = int(edges["target"].max(initial=0)) + 1

    restart_states = np.append(
        [reset_state, reset_state], edges["target"][edges["source"] == 0]
    ).astype(np.int32)
    transitions = np.tile(2 * n_columns * restart_states + 1, (reset_state + 1, 1))
    transitions[edges["source"], byte_to_column[edges["symbol"]]] = (
        2 * n_columns * edges["target"]
    )
    transitions[:, 1] = 2 * n_columns * np.arange(reset_state + 1)
    return transitions.ravel(), byte_to_column.tobytes(), n_columns * reset_state


def _parse_vectorized(
    transitions: np.ndarray, states: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    phrase_counts = np.zeros(len(states), np.int32)
    for step_symbols in symbols:
        entries = transitions.take(states + step_symbols)
        states = entries >> 1
        phrase_counts += entries & 1
    return states, phrase_counts


def _parse_sequential(
    transitions: np.ndarray, state: int, symbols: np.ndarray
) -> tuple[int, int]:
    phrase_count = 0
    for symbol in symbols.tolist():
        state, is_phrase_start = divmod(transitions.item(state + symbol), 2)
        phrase_count += is_phrase_start
    return state, phrase_count


def count_phrases(
    automaton: bytes, segments: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Greedily split texts into the longest phrases found in the reference and count the phrase starts per segment.

    Each segment is a column of bytes that either starts a text or continues the previous segment (``is_continuation``).
    A byte missing from the reference counts as its own phrase. All segments are parsed in parallel, each from a state
    predicted from the last bytes of its predecessor. The few mispredicted segments are then reparsed sequentially, so
    the counts are exact.
    """
    transitions, byte_to_column, initial_state = _build_transition_table(automaton)
    symbols = np.frombuffer(
        segments.tobytes().translate(byte_to_column), np.uint8
    ).reshape(segments.shape)
    predicted, _ = _parse_vectorized(
        transitions,
        np.full(len(is_continuation), initial_state, np.int32),
        symbols[-_WARMUP_BYTES:],
    )
    start_states = np.where(is_continuation, np.roll(predicted, 1), initial_state)
    end_states, phrase_counts = _parse_vectorized(transitions, start_states, symbols)
    for i in np.flatnonzero(is_continuation & (start_states != np.roll(end_states, 1))):
        while (
            i < len(start_states)
            and is_continuation[i]
            and start_states[i] != end_states[i - 1]
        ):
            start_states[i] = end_states[i - 1]
            end_states[i], phrase_counts[i] = _parse_sequential(
                transitions, int(start_states[i]), symbols[:, i]
            )
            i += 1
    return phrase_counts
