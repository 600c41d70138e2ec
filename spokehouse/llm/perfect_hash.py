"""Minimal perfect hashing: map n distinct 64-bit hashes to slots 0 to n - 1, reading one small integer per lookup.

Hashes are grouped into buckets of about two. Each bucket stores a *pilot*: the first seed that, when mixed into its
hashes, maps them all to free slots. A singleton bucket directly encodes a remaining free slot as a negative pilot.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

import numpy as np

from spokehouse.llm.arrays import sizes_to_offsets
from spokehouse.llm.hashing import mix

PILOT_TYPE = np.dtype("<i4")


def count_buckets(n_slots: int) -> int:
    """Return the number of buckets, and therefore pilots, for `n_slots` hashes."""
    return (n_slots + 1) // 2


def bucket_indices(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Return each hash's bucket index into the pilot array."""
    return (mix(hashes) % np.uint64(count_buckets(n_slots))).astype(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Return each hash's slot, given its bucket's pilot. Hashes outside the original set get an arbitrary slot."""
    displaced = mix(hashes ^ mix(pilots.astype(np.uint64))) % np.uint64(n_slots)
    return np.where(pilots < 0, -1 - pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find the pilots for a set of distinct hashes, placing the largest buckets first while most slots are free."""
    n_slots = len(hashes)
    if len(np.unique(hashes)) < n_slots:
        raise ValueError("the hashes must be distinct")
    buckets = bucket_indices(hashes, n_slots)
    sizes = np.bincount(buckets, minlength=count_buckets(n_slots))
    by_bucket = hashes[np.argsort(buckets)]
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_occupied = np.zeros(n_slots, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            slots = slot_indices(
                by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_slots,
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            is_collision_free = (
                ~is_occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pending = pending[~is_collision_free]
            pilots[pending] += 1
    pilots[sizes == 1] = -1 - np.flatnonzero(~is_occupied)
    return pilots
