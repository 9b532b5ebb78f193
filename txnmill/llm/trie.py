"""A double-array trie with vectorized matching at every position of a buffer."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

_FREE = -1


class DoubleArrayTrie:
    """A trie where node ``n`` has child ``c = base[n] + b`` for byte ``b`` if ``check[c] == n``."""

    def __init__(self, values: Mapping[bytes, int]):
        size = sum(map(len, values)) + 1024
        base = [0] * size
        check = [_FREE] * size
        value = [_FREE] * size
        used = bytearray(size)
        # Skip the low slots so that every base is positive.
        first_free = search_start = 256
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte, first_free = min(children), used.index(0, first_free)
            slot = used.index(0, first_free if len(children) == 1 else search_start)
            while True:
                if slot + 512 > len(used):
                    used.extend(bytes(size))
                    for column, fill_value in (
                        (base, 0),
                        (check, _FREE),
                        (value, _FREE),
                    ):
                        column.extend([fill_value] * size)
                if not any(used[slot - min_byte + byte] for byte in children):
                    break
                slot = used.index(0, slot + 1)
            search_start = max(search_start, slot - 64)
            base[node] = slot - min_byte
            for byte, child_keys in children.items():
                used[base[node] + byte], check[base[node] + byte] = 1, node
                queue.append((base[node] + byte, depth + 1, child_keys))
        end = max(used.rfind(1), 0) + 257
        self.base, self.check, self.value = (
            np.array(column[:end], np.int32) for column in (base, check, value)
        )

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every key match with ``end <= limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        results = [(starts[:0], starts[:0], nodes[:0])]
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            has_child = self.check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            length = length + 1
            values = self.value[nodes]
            is_terminal = values != _FREE
            results.append(
                (starts[is_terminal], starts[is_terminal] + length, values[is_terminal])
            )
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))
