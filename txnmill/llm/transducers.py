"""A byte-level BPE tokenizer implemented as two chained deterministic transducers.

``PreTokenizer`` reads characters and emits pre-token start positions. ``BpeTokenCounter``
reads the bytes of a pre-token, and each of its transitions emits the change in the token count.
Neither runs sequentially: both convert chunks to state maps and compose them with a prefix scan.
"""

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np

from txnmill.llm.arrays import (
    split_spans,
    lengths_to_offsets,
    iter_row_chunks,
    run_starts,
)

# Character classes. The split rule's lookahead is encoded in the symbol: whitespace is "last"
# when followed by non-whitespace, and an apostrophe may start a contraction.
(
    LETTER,
    DIGIT,
    OTHER,
    WHITE,
    LAST_SPACE,
    LAST_WHITE,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = range(8)
_START_OF_TEXT = 8
_UNKNOWN = 255
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

# States 0-3 mean "inside a run of" the character class with the same value.
_FRESH, _AFTER_SPACE, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)
_STATES = range(8)


def _split_transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether a pre-token starts at this character."""
    if symbol >= _START_OF_TEXT:
        state, symbol = _FRESH, symbol - _START_OF_TEXT
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_FRESH if state == _ONE_TO_GO else _ONE_TO_GO), False
    if symbol in (LAST_SPACE, LAST_WHITE):
        return (_AFTER_SPACE if symbol == LAST_SPACE else _FRESH), True
    if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (_ONE_TO_GO if symbol == SHORT_CONTRACTION else _TWO_TO_GO), True
    return symbol, state not in (symbol, _AFTER_SPACE)


class PreTokenizer:
    """Finds pre-token boundaries with a parallel prefix scan.

    A chunk of text maps each entry state to an exit state. There are few distinct maps, so they are
    assigned ids and composed through a lookup table. The up-sweep merges chunks of 1, 2, 4, ...
    characters, and the down-sweep propagates the entry state to each chunk.
    """

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        transitions = [
            [_split_transition(state, symbol) for state in _STATES]
            for symbol in range(16)
        ]
        self._emits = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        ).ravel()
        symbol_maps = [
            tuple(next_state for next_state, _ in row) for row in transitions
        ]
        maps = [tuple(_STATES)]
        map_ids = {tuple(_STATES): 0}
        for first in maps:
            for second in symbol_maps:
                composed = tuple(second[state] for state in first)
                if map_ids.setdefault(composed, len(maps)) == len(maps):
                    maps.append(composed)
        self._symbol_maps = np.array(
            [map_ids[state_map] for state_map in symbol_maps], np.int32
        )
        self._applied = np.array(maps, np.uint8)
        # Pack each map's eight states into one integer to use as its lookup key.
        keys = self._applied.view("<u8").ravel()
        key_order = np.argsort(keys).astype(np.int32)
        pair_keys = (
            np.ascontiguousarray(self._applied[:, self._applied]).view("<u8")[..., 0].T
        )
        self._composed = key_order[np.searchsorted(keys[key_order], pair_keys)].ravel()

    def _symbols(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbols = self._kinds.take(codepoints)
        is_unknown = symbols == _UNKNOWN
        if is_unknown.any():
            for codepoint in np.unique(codepoints[is_unknown]):
                self._kinds[codepoint] = self._classify(chr(codepoint))
            symbols = self._kinds.take(codepoints)
        same_text = np.ones(len(codepoints) + 3, bool)
        same_text[offsets] = False
        is_last = (
            (symbols[:-1] == WHITE)
            & (symbols[1:] != WHITE)
            & same_text[1 : len(codepoints)]
        )
        symbols[:-1] += is_last * (
            LAST_WHITE - WHITE - (codepoints[:-1] == ord(" "))
        ).astype(np.uint8)
        apostrophes = np.flatnonzero(codepoints == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[same_text[matches + distance]]
                matches = matches[codepoints[matches + distance] == ord(letter)]
            symbols[matches] = (
                SHORT_CONTRACTION if len(suffix) == 1 else LONG_CONTRACTION
            )
        symbols[~same_text[: len(codepoints)]] += _START_OF_TEXT
        return symbols

    def _entry_states(self, maps: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state by recursively scanning pairs of chunks."""
        if len(maps) <= 1:
            return np.full(len(maps), _FRESH, np.uint8)
        padded = np.append(maps, np.int32(0)) if len(maps) % 2 else maps
        left, right = padded[::2], padded[1::2]
        states = np.empty(len(padded), np.uint8)
        states[::2] = self._entry_states(
            self._composed.take(left * len(self._applied) + right)
        )
        states[1::2] = self._applied.take(left * len(_STATES) + states[::2])
        return states[: len(maps)]

    def starts(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pre-token start positions for texts given as code points and offsets."""
        if not len(codepoints):
            return np.zeros(0, np.int64)
        symbols = self._symbols(codepoints, offsets)
        states = self._entry_states(self._symbol_maps.take(symbols))
        return np.flatnonzero(
            self._emits.take(symbols * np.uint8(len(_STATES)) + states)
        )


# A partial match: (matched bytes, previous token, token count at its start minus current count).
_Match = tuple[bytes, bytes, int]
_INITIAL_STATE: tuple[_Match, ...] = ((b"", b"", 0),)
_EMISSION_BITS = 16
_FEW_CHUNKS = 16
_CHUNK_BYTES, _LOOK_BACK_BYTES = 64, 16
_STATE_BITS = 32


class BpeTokenCounter:
    """Counts the BPE tokens in pre-tokens, consuming one byte per transition.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes
    to itself. The encoding of a prefix therefore ends with the unique token that can follow the
    encoding of the preceding bytes, and a state only needs to track partial matches that may still
    become a token. The full automaton is too large to build, so transitions are compiled lazily
    and at most ``capacity`` are cached.

    Pre-tokens are split into chunks, which are processed in lockstep. A chunk's state map gives
    the exit state and emitted token count for each possible entry state.
    """

    def __init__(self, merges: Iterable[tuple[bytes, bytes]], capacity: int = 600_000):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [bytes([byte]) for byte in range(256)] + [
            b"".join(pair) for pair in self._ranks
        ]
        self._tokens = {token: token for token in tokens}
        self._stems = {
            token[:end]: token[:end] for token in tokens for end in range(len(token))
        }
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._states, self._numbers = [_INITIAL_STATE], {_INITIAL_STATE: 0}
        self._matches: dict[_Match, _Match] = {}
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        self._transitions: dict[int, int] = {}

    def _number(self, state: tuple[_Match, ...]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _can_follow(self, previous: bytes, token: bytes) -> bool:
        if (previous, token) not in self._follows:
            parts = [self._tokens[bytes([byte])] for byte in previous + token]
            while candidates := [
                (self._ranks[pair], index)
                for index, pair in enumerate(pairwise(parts))
                if pair in self._ranks
            ]:
                _, index = min(candidates)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._follows[previous, token] = parts == (
                [previous, token] if previous else [token]
            )
        return self._follows[previous, token]

    def _compile(self, key: int) -> int:
        """Compile and cache a (state, byte) transition as a packed next state and count delta."""
        if len(self._transitions) >= self._capacity:
            self._transitions.clear()
            self._follows.clear()
        byte = bytes([key & 0xFF])
        extended = [
            (prefix + byte, previous, count)
            for prefix, previous, count in self._states[key >> 8]
        ]
        for token, previous, count in extended:
            if token in self._tokens and (
                len(token) == 1 or self._can_follow(previous, token)
            ):
                break
        emitted = count + 1
        partial_matches = [
            (self._stems[prefix], previous, count - emitted)
            for prefix, previous, count in extended
            if prefix in self._stems
        ]
        partial_matches.append((b"", self._tokens[token], 0))
        state = tuple(
            self._matches.setdefault(match, match) for match in partial_matches
        )
        self._transitions[key] = (
            self._number(state) << _EMISSION_BITS | emitted & 0xFFFF
        )
        return self._transitions[key]

    def _run(self, state: int, data: bytes) -> tuple[int, int]:
        total = 0
        for byte in data:
            packed = self._transitions.get(state << 8 | byte) or self._compile(
                state << 8 | byte
            )
            state = packed >> _EMISSION_BITS
            total = total + ((packed & 0xFFFF) ^ 0x8000) - 0x8000
        return state, total

    def _read(
        self,
        states: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        data: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's exit state and token count, vectorized until few spans remain."""
        states = states.copy()
        totals = np.zeros(len(lengths), np.int64)
        active = np.flatnonzero(lengths)
        get_cached = self._transitions.get
        depth = 0
        while len(active) > _FEW_CHUNKS:
            keys = states[active] << 8 | data[starts[active] + depth]
            order = np.argsort(keys)
            active, keys = active[order], keys[order]
            is_new = run_starts(keys)
            packed = [
                get_cached(key) or self._compile(key) for key in keys[is_new].tolist()
            ]
            packed = np.array(packed)[np.cumsum(is_new) - 1]
            states[active] = packed >> _EMISSION_BITS
            totals[active] += packed.astype(np.int16)
            depth += 1
            active = active[lengths[active] > depth]
        for index in active:
            remaining = data[starts[index] + depth : starts[index] + lengths[index]]
            states[index], emitted = self._run(int(states[index]), remaining.tobytes())
            totals[index] += emitted
        return states, totals

    def _scan(
        self, entry_states: np.ndarray, has_next: np.ndarray, *chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final state and token count from each chunk's start to its pre-token's end.

        Each chunk's map is computed for the given entry state and for every exit state of the
        previous chunk. The scan then composes the maps of 2, 4, 8, ... chunks, summing the counts.
        """
        starts, lengths, data = chunks
        entry_keys = keys = np.arange(len(entry_states)) << _STATE_BITS | entry_states
        visited = set(keys[1:][has_next[:-1]].tolist())
        maps = []
        while len(keys):
            chunk_ids, states = np.divmod(keys, 1 << _STATE_BITS)
            exit_states, counts = self._read(
                states, starts[chunk_ids], lengths[chunk_ids], data
            )
            successors = np.where(
                has_next[chunk_ids], chunk_ids + 1 << _STATE_BITS | exit_states, -1
            )
            maps.append((keys, successors, exit_states, counts))
            keys = np.array(
                sorted(set(successors[successors >= 0].tolist()) - visited), np.int64
            )
            visited.update(keys.tolist())
        maps = np.hstack(maps)
        keys, successors, exit_states, counts = maps[:, np.argsort(maps[0])]
        successors = np.where(successors >= 0, np.searchsorted(keys, successors), -1)
        while len(left := np.flatnonzero(successors >= 0)):
            right = successors[left]
            counts[left] += counts[right]
            exit_states[left], successors[left] = exit_states[right], successors[right]
        positions = np.searchsorted(keys, entry_keys)
        return exit_states[positions], counts[positions]

    def counts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Count the tokens in each pre-token, in batches sized to fit the cache capacity."""
        rows, starts, lengths = split_spans(
            offsets[:-1], np.diff(offsets), _CHUNK_BYTES
        )
        totals = np.zeros(len(offsets) - 1, np.int64)
        carry_state = _INITIAL_STATE
        for batch in iter_row_chunks(lengths_to_offsets(lengths), self._capacity // 8):
            if max(len(self._transitions), len(self._states)) > 0.8 * self._capacity:
                self._forget()
            # A short lookback almost always predicts a chunk's entry state.
            is_inner = starts[batch] > offsets[rows[batch]]
            lookback = is_inner * _LOOK_BACK_BYTES
            entry_states, _ = self._read(
                np.zeros_like(lookback), starts[batch] - lookback, lookback, data
            )
            if is_inner[0]:
                entry_states[0], is_inner[0] = self._number(carry_state), False
            has_next = np.append(is_inner[1:], False)
            exit_states, counts = self._scan(
                entry_states, has_next, starts[batch], lengths[batch], data
            )
            totals[rows[batch][~is_inner]] += counts[~is_inner]
            carry_state = self._states[exit_states[~is_inner][-1]]
        return totals
