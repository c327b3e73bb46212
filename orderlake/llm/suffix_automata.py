"""Byte-level suffix automata, packed into NumPy arrays for vectorized matching of many texts."""

from __future__ import annotations

import numpy as np

ALPHABET_SIZE = 256
# Texts are split into lanes of this size and parsed in lockstep. The size does not affect counts.
LANE_BYTES = 2048

# Sentinel for empty slots; this byte never occurs in UTF-8.
_EMPTY_LABEL = 0xFF

# Each state is an offset into both arrays, and the start state is 0. A state has a transition on
# a byte if `labels[state + byte] == byte`, and it leads to `targets[state + byte]`.
Automaton = tuple[np.ndarray, np.ndarray]


def build_suffix_automaton(text: bytes) -> Automaton:
    """Build the automaton (`labels`, `targets`) that accepts exactly the substrings of `text`."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][byte]
        if max_lengths[next_state] == max_lengths[state] + 1:
            suffix_links[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[next_state]))
        suffix_links.append(suffix_links[next_state])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[next_state] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == next_state:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return _pack_transitions(transitions)


def count_phrases(
    automata: list[Automaton],
    data: np.ndarray,
    offsets: np.ndarray,
    lane_bytes: int = LANE_BYTES,
) -> np.ndarray:
    """Count the greedy longest-match phrases for each automaton (row) and text (column).

    A phrase ends when a byte has no transition, and that byte starts the next phrase. A byte
    absent from the automaton is a single-byte phrase. Each lane is parsed speculatively as if it
    started a new phrase, then corrected using the final state of the previous lane.
    """
    lane_counts = -(-np.diff(offsets) // lane_bytes)
    text_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
    lane_in_text = (
        np.arange(len(text_ids)) - (np.cumsum(lane_counts) - lane_counts)[text_ids]
    )
    starts = offsets[text_ids] + lane_in_text * lane_bytes
    ends = np.minimum(offsets[text_ids + 1], starts + lane_bytes)
    continuations = {
        lane: data[starts[lane] : ends[lane]].data
        for lane in np.flatnonzero(lane_in_text)
    }

    longest_first = np.argsort(starts - ends)
    text_order = np.argsort(longest_first)
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    steps = [data[starts[:count] + step] for step, count in enumerate(active_counts)]
    counts = []
    for automaton in automata:
        phrase_counts, last_states = _parse_lanes(automaton, steps, len(text_ids))[
            :, text_order
        ].tolist()
        _resynchronize_lanes(automaton, continuations, phrase_counts, last_states)
        counts.append(np.bincount(text_ids, phrase_counts, len(lane_counts)))
    return np.array(counts)


def _get_restart_states(automaton: Automaton) -> tuple[np.ndarray, int]:
    """Return the state after each possible first byte of a phrase, and the dead state."""
    labels, targets = automaton
    dead = len(labels) - ALPHABET_SIZE
    return (
        np.where(
            labels[:ALPHABET_SIZE] == np.arange(ALPHABET_SIZE),
            targets[:ALPHABET_SIZE],
            dead,
        ),
        dead,
    )


def _parse_lanes(
    automaton: Automaton, steps: list[np.ndarray], num_lanes: int
) -> np.ndarray:
    """Parse all lanes and return two rows: each lane's phrase count and its final state."""
    labels, targets = automaton
    restarts, dead = _get_restart_states(automaton)
    states = np.full(num_lanes, dead, np.int32)
    phrase_counts = np.zeros(num_lanes, np.int32)
    for symbols in steps:
        slots = states[: len(symbols)] + symbols
        is_mismatch = labels.take(slots) != symbols
        states[: len(symbols)] = np.where(
            is_mismatch, restarts.take(symbols), targets.take(slots)
        )
        phrase_counts[: len(symbols)] += is_mismatch
    return np.stack([phrase_counts, states])


def _resynchronize_lanes(
    automaton: Automaton,
    continuations: dict[int, memoryview],
    phrase_counts: list[int],
    last_states: list[int],
) -> None:
    """Correct the phrase counts and final states of continuation lanes in place.

    The actual and speculative parses are replayed until their states converge, after which they
    are identical. In prose this takes only a few words.
    """
    labels, targets = (memoryview(array) for array in automaton)
    restarts, dead = _get_restart_states(automaton)
    restarts = restarts.tolist()
    for lane, text in continuations.items():
        actual_state = last_states[lane - 1]
        speculative_state = dead
        correction = 0
        for byte in text:
            if actual_state == speculative_state:
                break
            if labels[actual_state + byte] == byte:
                actual_state = targets[actual_state + byte]
            else:
                actual_state = restarts[byte]
                correction = correction + 1
            if labels[speculative_state + byte] == byte:
                speculative_state = targets[speculative_state + byte]
            else:
                speculative_state = restarts[byte]
                correction = correction - 1
        else:
            last_states[lane] = actual_state
        phrase_counts[lane] += correction


def _pack_transitions(transitions: list[dict[int, int]]) -> Automaton:
    """Compress the sparse transition table by row displacement and append a dead state."""
    offsets, offset, occupied_mask = [], 0, 0
    for row in transitions:
        row_mask = sum(1 << byte for byte in row)
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets.append(offset)
        offset = offset + 1
        occupied_mask = (occupied_mask | row_mask) >> 1

    labels = np.full(offset + ALPHABET_SIZE, _EMPTY_LABEL, np.uint8)
    targets = np.zeros(len(labels), np.int32)
    slots = [start + byte for start, row in zip(offsets, transitions) for byte in row]
    labels[slots] = [byte for row in transitions for byte in row]
    targets[slots] = [offsets[state] for row in transitions for state in row.values()]
    return labels, targets
