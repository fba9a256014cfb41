"""Scans of packed texts."""

import numpy as np

from cinestat.llm.packed import smallest_in_window


def test_windows_of_a_very_long_text_choose_as_in_a_short_one():
    rng, edge = np.random.default_rng(1), 1 << 26
    values = np.zeros(edge + 300, np.uint64)
    for at in (0, edge - 300):
        # equal in their upper 24 bits, different in the next 14
        values[at:at + 600] = (7 << 40) + (rng.permutation(600).astype(np.uint64) << np.uint64(27))
    found = smallest_in_window(values, 50)
    assert len(found) == len(values) - 49
    for at in (0, edge - 300):
        assert (found[at:at + 551] == smallest_in_window(values[at:at + 600], 50) + at).all()
