"""An Aho-Corasick automaton (1975) over word ids, stored in a few flat arrays.

Matching words rather than characters makes it about twenty times smaller than a character trie,
and restricts matches to word boundaries.
"""

import numpy as np

from txnmill.llm.arrays import split_spans, find_true_runs

UNKNOWN = -1

_ROOT = 0
_LANE_SYMBOLS = 128


class Automaton:
    """Finds all occurrences of all patterns, which are given as spans of one array of symbols.

    States are the nodes of the pattern trie, numbered in breadth-first order. This keeps the edges
    sorted by parent and symbol, so a transition is a binary search. ``accepting`` holds each
    pattern's accepting state; identical patterns share one.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._alphabet = int(symbols.max(initial=0)) + 1
        self._longest = int(lengths.max(initial=1))
        self._shortest = int(lengths.min(initial=self._longest))
        self._edges = np.array([-1])
        self._fallback = np.zeros(1, np.int32)
        self.accepting = np.zeros(len(starts), np.int64)
        level_starts = [1]
        for depth in range(self._longest):
            active = np.flatnonzero(lengths > depth)
            edges = (
                self.accepting[active] * self._alphabet
                + symbols[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edges, return_inverse=True)
            self.accepting[active] = len(self._edges) + edge_indices
            parents, edge_symbols = np.divmod(edges, self._alphabet)
            failure_links = self._step(self._fallback[parents], edge_symbols)
            self._edges = np.append(self._edges, edges)
            self._fallback = np.append(self._fallback, failure_links)
            level_starts.append(len(self._edges))
        self._level_starts = np.array(level_starts)

        # Output links: for each state, the longest pattern that is a suffix of the input so far.
        self._reported = np.zeros(len(self._edges), np.int32)
        self._reported[self.accepting] = self.accepting
        for level in map(slice, level_starts[:-1], level_starts[1:]):
            direct = self._reported[level]
            inherited = self._reported[self._fallback[level]]
            self._reported[level] = np.where(direct != _ROOT, direct, inherited)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links where no edge matches."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.arange(len(states))
        while len(pending):
            edges = states.astype(np.int64) * self._alphabet + symbols[pending]
            targets = np.searchsorted(self._edges, edges, "right") - 1
            has_edge = self._edges[targets] == edges
            next_states[pending[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self._fallback[states[needs_fallback]]
        return next_states

    def _states(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the state after each symbol at which a pattern could end.

        An unknown symbol resets the automaton to the root, so runs of known symbols are scanned in
        parallel. Long runs are split into lanes, each of which overlaps the previous lane enough
        to warm up its state.
        """
        _, run_starts, run_lengths = find_true_runs(symbols != UNKNOWN, offsets)
        run_starts = run_starts[run_lengths >= self._shortest]
        run_lengths = run_lengths[run_lengths >= self._shortest]
        run_ids, starts, lengths = split_spans(run_starts, run_lengths, _LANE_SYMBOLS)
        cursors = np.maximum(starts - self._longest + 1, run_starts[run_ids])
        ends = starts + lengths
        symbol_states = np.zeros(len(symbols), np.int32)
        states = np.zeros(len(starts), np.int32)
        while len(cursors):
            states = self._step(states, symbols[cursors])
            # A lane that is warming up has read less input, so its state is never the deeper one.
            symbol_states[cursors] = np.maximum(symbol_states[cursors], states)
            has_next = cursors + 1 < ends
            cursors = cursors[has_next] + 1
            ends = ends[has_next]
            states = states[has_next]
        return symbol_states

    def matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return start, end and accepting state of every match within a row, including overlaps."""
        states = self._reported[self._states(symbols, offsets)]
        ends = np.flatnonzero(states) + 1
        states = states[ends - 1]
        results = [(ends, states)]
        while len(ends):
            states = self._reported[self._fallback[states]]
            ends = ends[states != _ROOT]
            states = states[states != _ROOT]
            results.append((ends, states))
        ends, states = (np.concatenate(column) for column in zip(*results, strict=True))
        return ends - np.searchsorted(self._level_starts, states, "right"), ends, states
