"""Binary-fuse filters: static membership tests of about nine bits a key.

Each key owns three slots in consecutive segments of a byte array, whose XOR
is the key's 8-bit fingerprint. A key of the set always passes; another one
passes with a chance of 1 in 256.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEAD = "<QII"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slots(keys: np.ndarray, seed: int, length: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key (3 x n) and its fingerprint."""
    h = _mix(keys, seed)
    again = _mix(h, seed ^ 0x5BD1E995)
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    within = np.uint64(length - 1)
    parts = (again, again >> np.uint64(20), again >> np.uint64(40))
    slots = np.stack([(first + np.uint64(i)) * np.uint64(length) + (p & within) for i, p in enumerate(parts)])
    return slots.astype(np.int64), (h & np.uint64(0xFF)).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (key, its own slot), each slot free of the keys that remain."""
    alive = np.arange(slots.shape[1])
    rounds = []
    while len(alive):
        flat = slots[:, alive].ravel()
        lonely = np.bincount(flat, minlength=size)[flat] == 1
        at = np.flatnonzero(lonely)
        if not len(at):
            return None
        keys, first = np.unique(at % len(alive), return_index=True)
        rounds.append((alive[keys], flat[at[first]]))
        rest = np.ones(len(alive), bool)
        rest[keys] = False
        alive = alive[rest]
    return rounds


def build_filter(keys: np.ndarray) -> bytes:
    """A filter over 64-bit ``keys``; repeats are ignored, none gives an empty filter."""
    keys = np.unique(np.asarray(keys).astype(np.int64).view(np.uint64))
    n = len(keys)
    if not n:
        return b""
    length = 1 << max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
    starts = max(1, math.ceil(n * spare / length) - 2)
    seed = 1
    while True:
        slots, marks = _slots(keys, seed, length, starts)
        rounds = _peel(slots, (starts + 2) * length)
        if rounds is not None:
            break
        seed += 1
        if seed % 8 == 0:  # a rare unlucky size gets more room
            starts += 1 + starts // 8
    table = np.zeros((starts + 2) * length, np.uint8)
    for own, slot in reversed(rounds):
        # the key's own slot still holds zero, so it drops out of the XOR
        table[slot] = marks[own] ^ np.bitwise_xor.reduce(table[slots[:, own]], axis=0)
    return struct.pack(_HEAD, seed, length, starts) + table.tobytes()


def may_contain(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` may be in the set the filter was built over."""
    keys = np.asarray(keys).astype(np.int64).view(np.uint64)
    if not packed:
        return np.zeros(len(keys), bool)
    seed, length, starts = struct.unpack_from(_HEAD, packed)
    table = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEAD))
    slots, marks = _slots(keys, seed, length, starts)
    return np.bitwise_xor.reduce(table[slots], axis=0) == marks
