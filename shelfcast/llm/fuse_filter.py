"""A binary fuse filter over 64-bit keys (Graf and Lemire, 2022).

It uses about nine bits per key, with no false negatives and a false positive rate of 1/256. Keys cannot be
added after construction, which suits immutable snapshots.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import pair_hash, mix64


class FuseFilter(NamedTuple):
    """Membership filter that stores each key's fingerprint as the XOR of three cells in consecutive segments."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        # Sizing parameters from the paper, chosen so that three-way peeling succeeds with high probability.
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_size / math.log(3.33) + 2.25), 18)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        n_cells = max(math.ceil(capacity / segment_length), 3) * segment_length

        for seed in count():
            fingerprints, slots = _hash_keys(keys, seed, segment_length, n_cells)
            rounds = _peel(slots, n_cells)
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                break
        cells = np.zeros(n_cells, np.uint8)
        for peeled, singleton_cells in reversed(rounds):
            cells[singleton_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[slots[:, peeled]]
            )
        return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, slots = _hash_keys(
            keys, self.seed, self.segment_length, len(self.cells)
        )
        return fingerprints == np.bitwise_xor.reduce(
            np.frombuffer(self.cells, np.uint8)[slots]
        )


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    key_hash = pair_hash(keys, np.array([seed]))
    offset_hash = mix64(key_hash)
    segment = (key_hash >> 8) % (n_cells // segment_length - 2)
    slots = [
        (segment + i) * segment_length + (offset_hash >> 21 * i) % segment_length
        for i in range(3)
    ]
    return key_hash.astype(np.uint8), np.array(slots, np.int64)


def _peel(slots: np.ndarray, n_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that map to a singleton cell. Return the key indices and cells for each round."""
    key_counts = np.bincount(slots.ravel(), minlength=n_cells)
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    rounds = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while singleton_cells.size:
        peeled, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        rounds.append((peeled, singleton_cells[first_indices]))
        affected_cells = slots[:, peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return rounds
