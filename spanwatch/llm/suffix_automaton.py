"""Word-level suffix automaton for finding repeated substrings in a set of passages."""

import numpy as np
import pyarrow.compute as pc

from spanwatch.llm.batches import Words, compute_offsets


class SuffixAutomaton:
    """Accepts every substring of the passages. Stored in flat arrays, about 40 bytes per word."""

    def __init__(self, passages: Words, is_duplicated: np.ndarray):
        """Build the automaton. `is_duplicated` flags passages that represent multiple occurrences."""
        self._vocabulary = passages.vocabulary
        separator = len(self._vocabulary)
        # Reserve one extra symbol, with no transitions, for out-of-vocabulary words.
        self._symbols = separator + 2
        sequence = np.insert(passages.ids, passages.offsets[1:], separator)
        transitions, links, lengths, prefix_states = _build_automaton(sequence.tolist())

        sources = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        keys = sources * self._symbols + np.array(
            [s for edges in transitions for s in edges], np.int64
        )
        targets = np.array(
            [state for edges in transitions for state in edges.values()], np.int32
        )
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._targets = targets[order]
        self._links = np.array(links, np.int32)
        self._lengths = np.array(lengths, np.int32)
        # A suffix link's target has its source's end positions and at least one more, so it repeats.
        self._repeated = np.zeros(len(transitions), bool)
        self._repeated[prefix_states] = np.repeat(is_duplicated, passages.lengths + 1)
        self._repeated[self._links[1:]] = True

    def matching_statistics(self, texts: Words) -> np.ndarray:
        """Return the length of the longest substring ending at each word that repeats in the passages.

        Vectorized across texts, one word per step, so it works best on many short texts.
        """
        vocab_ids = pc.index_in(texts.vocabulary, self._vocabulary).fill_null(
            self._symbols - 1
        )
        symbols = vocab_ids.to_numpy()[texts.ids]
        text_lengths = texts.lengths
        starts = compute_offsets(text_lengths)
        states = np.zeros(len(text_lengths), np.int64)
        match_lengths = np.zeros(len(text_lengths), np.int64)
        statistics = np.zeros(len(symbols), np.int64)
        for step in range(text_lengths.max(initial=0)):
            active = pending = np.flatnonzero(text_lengths > step)
            while len(pending):
                keys = states[pending] * self._symbols + symbols[starts[pending] + step]
                edge_indices = np.searchsorted(self._keys, keys)
                has_transition = self._keys[edge_indices] == keys
                states[pending[has_transition]] = self._targets[
                    edge_indices[has_transition]
                ]
                match_lengths[pending[has_transition]] += 1
                pending = pending[~has_transition & (states[pending] > 0)]
                states[pending] = self._links[states[pending]]
                match_lengths[pending] = self._lengths[states[pending]]
            active_states = states[active]
            link_lengths = self._lengths[np.maximum(self._links[active_states], 0)]
            repeat_lengths = np.where(
                self._repeated[active_states], match_lengths[active], link_lengths
            )
            statistics[starts[active] + step] = repeat_lengths
        return statistics


def _build_automaton(
    sequence: list[int],
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Build transitions, suffix links, lengths and prefix states with Blumer's online algorithm."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    prefix_states = []
    last = 0
    for length, symbol in enumerate(sequence, start=1):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(length)
        prefix_states.append(last)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths, prefix_states
