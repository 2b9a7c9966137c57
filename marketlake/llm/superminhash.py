"""SuperMinHash signatures of sets of hashed elements."""

from __future__ import annotations

import numpy as np

from .arrays import mix

#: Slots of a signature; step numbers take the top 7 bits of a value.
SLOTS = 128

#: What each step adds to an element before it is scrambled.
_STEPS = np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` minima per set; an empty set keeps the largest value.

    Every element walks through the slots in its own random order.  At step j it
    offers its next slot the value j plus a fraction, so an element never gives
    two slots the same rank; that correlation is what lowers the variance
    against independent minima.  A set stops as soon as every slot holds a value
    below the next step, which for long texts is after one or two steps.
    """
    sets = len(offsets) - 1
    minima = np.full((sets, SLOTS), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    swaps: list[np.ndarray] = []
    for step in range(SLOTS):
        if not len(elements):
            break
        draw = mix(elements + _STEPS[step])
        swap = step + ((mix(draw) >> np.uint64(32)) * np.uint64(SLOTS - step)
                       >> np.uint64(32)).astype(np.int64)
        slot = swap
        for earlier in range(step - 1, -1, -1):   # undo the swaps of this element so far
            slot = np.where(slot == swaps[earlier], earlier, slot)
        value = (np.uint64(step) << np.uint64(57)) | (draw >> np.uint64(7))
        np.minimum.at(minima.reshape(-1), owner * SLOTS + slot, value)
        swaps.append(swap)
        open_sets = minima.max(axis=1) >> np.uint64(57) > step
        if not open_sets.all():
            on = open_sets[owner]
            elements, owner = elements[on], owner[on]
            swaps = [s[on] for s in swaps]
    return minima
