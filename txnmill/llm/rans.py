"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

Token ``i`` of a block goes to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so a step encodes one token per lane with a few array operations.

Block layout (little-endian): the header; one checkpoint per segment, holding the stream position,
the CRC-32 of the segment's ids and the lane states; the stream; and a CRC-32 of all preceding
bytes. Each segment can be decoded independently from its checkpoint.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

from txnmill.llm.arrays import lengths_to_offsets

PRECISION = 20
MAX_LANES = 4096
SEGMENT_STEPS = 256

_MAGIC = b"rAN1"
# Magic, CRC-32 of the frequency table, lane count, steps per segment, token count.
_HEADER = struct.Struct("<4sIIIQ")
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)
_BITS = np.uint64(PRECISION)


class CorruptBlockError(ValueError):
    """A block is damaged, or belongs to another frequency table."""


class FrequencyTable:
    """Quantised token frequencies: each id's share of the ``2 ** PRECISION`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype("<u8")
        self.first_slots = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self.checksum = zlib.crc32(np.trim_zeros(self.frequencies, "b"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate slots in proportion to the counts, with at least one per observed id."""
        is_present = counts > 0
        free_slots = (1 << PRECISION) - int(is_present.sum())
        if free_slots < 0:
            raise ValueError(f"more than {1 << PRECISION} distinct ids")
        frequencies = is_present + (counts / max(counts.sum(), 1) * free_slots).astype(
            np.int64
        )
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def slot_owners(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Compress ids in reverse order so they decode forwards. Every id must be in the table."""
    ids = ids.astype("<u4")
    lanes = min(max(len(ids) // SEGMENT_STEPS, 1), MAX_LANES)
    segment_size = lanes * SEGMENT_STEPS
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND)
    stream = []
    words_written = 0
    for segment_index in reversed(range(len(checkpoints))):
        segment = ids[segment_index * segment_size :][:segment_size]
        for i in reversed(range(0, len(segment), lanes)):
            step_ids = segment[i : i + lanes].astype(np.intp)
            state = states[: len(segment) - i]
            frequencies = table.frequencies.take(step_ids)
            if not frequencies.all():
                raise ValueError("an id is missing from the frequency table")
            flush_lanes = np.flatnonzero(
                state >= frequencies << np.uint64(63 - PRECISION)
            )
            stream.append(state[flush_lanes].astype("<u4"))
            words_written += len(flush_lanes)
            state[flush_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequencies)
            state[:] = (
                (quotient << _BITS) + remainder + table.first_slots.take(step_ids)
            )
        checkpoints[segment_index] = (words_written, zlib.crc32(segment), states)
    checkpoints["position"] = words_written - checkpoints["position"]
    header = _HEADER.pack(_MAGIC, table.checksum, lanes, SEGMENT_STEPS, len(ids))
    body = b"".join([header, checkpoints.tobytes(), *reversed(stream)])
    return body + struct.pack("<I", zlib.crc32(body))


class EncodedBlock:
    """An encoded block, validated against its checksum on construction."""

    def __init__(self, data: bytes, table: FrequencyTable):
        body, checksum = memoryview(data)[:-4], data[-4:]
        if len(body) < _HEADER.size or struct.pack("<I", zlib.crc32(body)) != checksum:
            raise CorruptBlockError("the block does not match its checksum")
        magic, table_checksum, self._lanes, steps, self.n_tokens = _HEADER.unpack_from(
            body
        )
        if (magic, table_checksum) != (_MAGIC, table.checksum):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        self._table, self.segment_size = table, self._lanes * steps
        self.n_segments = -(-self.n_tokens // self.segment_size)
        dtype = _checkpoint_dtype(self._lanes)
        self._checkpoints = np.frombuffer(body, dtype, self.n_segments, _HEADER.size)
        self._stream = np.frombuffer(
            body[_HEADER.size + self._checkpoints.nbytes :], "<u4"
        )

    def segment(self, index: int) -> np.ndarray:
        """Decode one segment's ids from its checkpoint."""
        table = self._table
        checkpoint = self._checkpoints[index]
        pos = int(checkpoint["position"])
        states = checkpoint["states"].copy()
        ids = np.empty(
            min(self.segment_size, self.n_tokens - index * self.segment_size), "<u4"
        )
        for start in range(0, len(ids), self._lanes):
            state = states[: len(ids) - start]
            slots = state & np.uint64((1 << PRECISION) - 1)
            step_ids = table.slot_owners.take(slots.view(np.int64)).astype(np.intp)
            ids[start : start + self._lanes] = step_ids
            slots -= table.first_slots.take(step_ids)
            state[:] = table.frequencies.take(step_ids) * (state >> _BITS) + slots
            refill = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[refill] = (
                state[refill] << _WORD_BITS | self._stream[pos : pos + len(refill)]
            )
            pos += len(refill)
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise CorruptBlockError(
                f"the ids of segment {index} do not match their checksum"
            )
        return ids

    def ids(self) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0, "<u4"), *map(self.segment, range(self.n_segments))]
        )
