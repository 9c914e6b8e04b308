"""Range asymmetric numeral system with one static table of counts.

Ids are dealt to :data:`LANES` states in turn, so each step works on that many ids as one array.
Coding starts from the last id. What it held every :data:`STEPS` steps is kept as a checkpoint, from which
a reader can begin: it gets the ids of one segment without those before it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANES = 2048
STEPS = 256
#: Ids between two checkpoints.
SEGMENT = LANES * STEPS
_LEAST = np.uint64(1 << 31)  # states stay in [2^31, 2^63)
_WORD = np.uint64(32)


class Coded(NamedTuple):
    """A block of ids: 32-bit words, the states at each checkpoint, and how many words lie before it."""
    words: np.ndarray
    states: np.ndarray
    offsets: np.ndarray


class Table:
    """Shares of 2^bits slots for every id that occurs, in proportion to its count and one at least."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids = np.asarray(ids, np.int64)
        self.bits = max(16, len(self.ids).bit_length() + 3)
        spare, total = (1 << self.bits) - len(self.ids), int(sum(map(int, counts)))
        below = np.cumsum([0, *map(int, counts)], dtype=object)
        edges = np.array([b * spare // max(total, 1) + k for k, b in enumerate(below)], np.uint64)
        self.start, self.share = edges[:-1], np.diff(edges)
        self.at_slot = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.share.astype(np.int64))
        self.place = np.zeros(int(self.ids.max(initial=0)) + 1, np.int32)  # of each id in the table
        self.place[self.ids] = np.arange(len(self.ids))

    def encode(self, ids: np.ndarray) -> Coded:
        """The block for ``ids``, all of which the table must know."""
        place = self.place[ids]
        share, start = self.share[place], self.start[place]
        bits, rest = np.uint64(self.bits), np.uint64(1 << self.bits) - share
        limit = share << np.uint64(63 - self.bits)
        state = np.full(LANES, _LEAST)
        out, states, after = [], [], []
        written = 0
        for step in reversed(range(-(-len(ids) // LANES))):
            part = slice(step * LANES, min(len(ids), (step + 1) * LANES))
            own = state[:part.stop - part.start]
            full = own >= limit[part]
            out.append(own[full].astype(np.uint32))
            written += len(out[-1])
            own[full] >>= _WORD
            own += own // share[part] * rest[part] + start[part]
            if step % STEPS == 0:
                states.append(state.copy())
                after.append(written)
        words = np.concatenate([np.empty(0, np.uint32), *reversed(out)])
        return Coded(words, np.array(states[::-1], np.uint64).reshape(-1, LANES), written - np.array(after[::-1], np.int64))

    def decode(self, block: Coded, segment: int, length: int) -> np.ndarray:
        """The ``length`` first ids after checkpoint number ``segment``, up to the next one."""
        state, at = block.states[segment].copy(), int(block.offsets[segment])
        places = np.empty(length, np.int32)
        bits, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        for first in range(0, length, LANES):
            own = state[:min(LANES, length - first)]
            slot = own & mask
            place = self.at_slot[slot.view(np.int64)]
            places[first:first + len(own)] = place
            own >>= bits
            own *= self.share[place]
            own += slot - self.start[place]
            low = np.flatnonzero(own < _LEAST)
            own[low] = (own[low] << _WORD) | block.words[at:at + len(low)]
            at += len(low)
        return self.ids[places]
