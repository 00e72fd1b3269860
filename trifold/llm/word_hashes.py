"""Hashes of words and word sequences for whole batches of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20)
# Two independent random values for each byte; two odd multipliers.
_BYTES = _RANDOM.integers(0, 1 << 64, (2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_SLICE_BYTES = 2_000_000


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about two million bytes together, or one longer text."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + _SLICE_BYTES, "right")) - 1)
        yield low, high
        low = high


def word_hashes(texts: pa.Array, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every word of ``texts[low:high]``, and where each text's words end.

    Words are runs of anything but ASCII white space. The second result has
    one number more than there are texts and starts with 0. ``texts`` must
    hold no nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)[low : high + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    bounds = offsets - offsets[0]
    if not size:
        return np.zeros((2, 0), np.uint64), np.zeros(high - low + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, offsets[0])
    inside = ~_SPACE[data]
    follows = np.concatenate(([False], inside[:-1]))
    follows[bounds[:-1][bounds[:-1] < size]] = False
    starts = np.flatnonzero(inside & ~follows)
    letters = data[inside]
    # Where each word starts among the letters alone.
    first = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(first, len(letters)))
    places = np.arange(len(letters)) - np.repeat(first, lengths)
    longest = int(lengths.max(initial=0))
    found = np.zeros((2, len(starts)), np.uint64)
    if len(starts):
        for i in range(2):
            found[i] = mixed(np.add.reduceat(_BYTES[i][letters] * powers(_BASES[i], longest)[places], first))
    return found, np.searchsorted(starts, bounds)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2 to the 64th."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return factors.cumprod(dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(words: np.ndarray, n: int, base: int = _BASES[1]) -> np.ndarray:
    """Hash of the ``n`` words that start at each place; the last ``n - 1`` are of no use."""
    total, done = np.zeros_like(words), 0
    run, span = words, 1  # sums over 1, 2, 4, ... words
    while n:
        if n & 1:
            _add_later(total, run, done, base)
            done += span
        n >>= 1
        longer = run.copy()
        _add_later(longer, run, span, base)
        run, span = longer, 2 * span
    return mixed(total)


def _add_later(total: np.ndarray, run: np.ndarray, distance: int, base: int) -> None:
    """Add to each place the value ``distance`` places on, times ``base`` to that power."""
    n = max(0, len(run) - distance)
    total[:n] += run[distance:] * np.uint64(pow(base, distance, 1 << 64))


def sliding(reduce: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """``reduce`` (a minimum or maximum) over the ``n`` values that start at each place, as far as there are any."""
    run, span = values, 1
    while span < n:
        step = min(span, n - span)
        longer = run.copy()
        longer[:-step] = reduce(run[:-step], run[step:])
        run, span = longer, span + step
    return run
