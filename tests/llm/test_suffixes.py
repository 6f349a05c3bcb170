"""Suffix order and common prefixes against plain comparisons."""

from __future__ import annotations

import os

import numpy as np
import pytest

from revlens.llm.suffixes import common_prefixes, sort_suffixes


@pytest.mark.parametrize("seed", range(20))
def test_suffixes_and_what_neighbours_share(seed):
    rng = np.random.default_rng(seed)
    runs = [rng.integers(1, 2 + seed % 4, size) for size in rng.integers(1, 60, 6)]
    runs.append(runs[0])  # a whole copy
    text = np.concatenate([np.append(run, 0) for run in runs]).astype(np.int16)
    sizes = np.array([len(run) for run in runs])
    begins = np.cumsum(sizes + 1) - sizes - 1
    counts = rng.integers(1, sizes + 1)

    order = sort_suffixes(text, 100)
    suffixes = [text[p:p + np.flatnonzero(text[p:] == 0)[0]].tolist() for p in order]
    assert suffixes == sorted(suffixes)

    compared = {int(b) + k for b, c in zip(begins, counts) for k in range(c)}
    want = [len(os.path.commonprefix([suffixes[k - 1], suffixes[k]])) if k and p in compared else 0
            for k, p in enumerate(order.tolist())]
    assert common_prefixes(text, order, begins, counts).tolist() == want
