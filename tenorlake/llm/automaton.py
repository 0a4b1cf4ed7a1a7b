"""Byte-level suffix automaton construction and vectorized greedy parsing of text batches."""

from typing import NamedTuple

import numpy as np

from tenorlake.llm.arrays import lengths_to_offsets, positions_within_segments

# Pads short chunks. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


class ParseResult(NamedTuple):
    """Per-text phrase counts, and how many of those phrases are bytes unknown to the model."""

    phrases: np.ndarray
    unknown: np.ndarray


class TextChunks(NamedTuple):
    """Fixed-size chunks as the ``columns`` of a byte matrix, plus each text's first chunk index."""

    columns: np.ndarray
    firsts: np.ndarray


def split_into_chunks(
    data: np.ndarray, lengths: np.ndarray, chunk_size: int = 512
) -> TextChunks:
    """Split texts into padded chunks for batch parsing. ``chunk_size`` does not affect results."""
    chunk_counts = np.maximum(-(-lengths // chunk_size), 1)
    remaining = (
        np.repeat(lengths, chunk_counts)
        - positions_within_segments(chunk_counts) * chunk_size
    )
    padded = np.full((len(remaining), chunk_size), _PADDING_BYTE, np.uint8)
    padded[np.arange(chunk_size) < remaining[:, None]] = data
    return TextChunks(
        np.ascontiguousarray(padded.T), lengths_to_offsets(chunk_counts)[:-1]
    )


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` as ``state, byte, next state`` transition rows.

    Paths from state 0 correspond to the substrings of ``text``. Uses the online construction of
    Blumer et al. (1985), which produces fewer than ``3 * len(text)`` rows.
    """
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    rows = [
        (src, byte, dst)
        for src, row in enumerate(transitions)
        for byte, dst in row.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def cross_parse(automaton: np.ndarray, chunks: TextChunks) -> ParseResult:
    """Greedily parse each text into the longest substrings of the model, with no length limit.

    All chunks are parsed in lockstep, with one table lookup per byte. Each chunk must start in the
    end state of the previous one. Greedy parses resynchronize quickly, so that state is predicted
    from the previous chunk's last few bytes, and the rare mispredicted chunk is reparsed.
    """
    table, byte_to_symbol, width = _build_transition_table(automaton)
    columns = chunks.columns
    mid_phrase_offset = (width - 1) * width
    is_continuation = np.ones(columns.shape[1] + 1, bool)
    is_continuation[chunks.firsts] = is_continuation[-1] = False

    states = np.zeros(columns.shape[1], np.int32)
    for row in columns[len(columns) * 7 // 8 :]:
        states = table.take(states + byte_to_symbol.take(row))
    states = start_states = np.roll(states, 1) * is_continuation[:-1]
    phrases = np.zeros_like(states)
    unknown = np.zeros_like(states)
    for row in columns:
        states = table.take(states + byte_to_symbol.take(row))
        phrases += states < mid_phrase_offset
        unknown += states == 0

    transitions = memoryview(table)
    for idx in np.flatnonzero(
        start_states != np.roll(states, 1) * is_continuation[:-1]
    ):
        while is_continuation[idx] and start_states[idx] != states[idx - 1]:
            start_states[idx] = state = int(states[idx - 1])
            symbols = byte_to_symbol.take(columns[:, idx]).tolist()
            visited = np.array(
                [state := transitions[state + symbol] for symbol in symbols]
            )
            phrases[idx], unknown[idx] = (visited < mid_phrase_offset).sum(), (
                visited == 0
            ).sum()
            states[idx], idx = state, idx + 1
    return ParseResult(*np.add.reduceat([phrases, unknown], chunks.firsts, axis=1))


def _build_transition_table(
    automaton: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Build a dense transition table in which a mismatched byte starts the next phrase.

    Symbol 0 represents unknown bytes and the last symbol represents padding. The first rows, one
    per symbol, are the states after that symbol starts a phrase; the automaton's states follow.
    Entries are row indices times the width, so adding a symbol gives the next flat index.
    """
    states, input_bytes, targets = automaton.T
    alphabet = input_bytes[states == 0]
    width = len(alphabet) + 2
    byte_to_symbol = np.zeros(256, np.int32)
    byte_to_symbol[alphabet], byte_to_symbol[_PADDING_BYTE] = (
        np.arange(1, width - 1),
        width - 1,
    )
    table = np.tile(
        np.arange(width, dtype=np.int32) * width, (width + targets.max() + 1, 1)
    )
    table[width + states, byte_to_symbol[input_bytes]] = (width + targets) * width
    table[1 : width - 1] = table[width + targets[states == 0]]
    return table.ravel(), byte_to_symbol, width
