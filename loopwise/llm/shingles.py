"""Word shingles of whole texts as 64-bit hashes, computed with numpy over Arrow buffers.

Words are runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
A text's shingle set holds its distinct runs of ``width`` words; a text with
fewer words has one shingle, the whole sequence, and a text without words none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_SLICE_BYTES = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a byte buffer."""
    space = _IS_SPACE[data]
    edge = np.diff(np.concatenate(([True], space, [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    # A word's hash is its slice of one running polynomial, shifted back to power zero.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * _powers(_BASE, len(data)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def _sets_of(data: np.ndarray, cuts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text ``data[cuts[i]:cuts[i + 1]]``.

    Texts must be separated by white space, or be alone in the buffer.
    """
    starts, words = word_hashes(data)
    rows = np.searchsorted(starts, cuts)
    factors = _powers(0xD6E8FEB86659FD93, width)[::-1]
    n = max(len(words) - width + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        runs += words[i:i + n] * factors[i]
    runs = mix(runs)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        elif b > a:
            whole = np.uint64(b - a) + (words[a:b] * factors[:b - a]).sum(dtype=np.uint64)
            yield mix(np.array([whole], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text of an Arrow string array, in order.

    Null texts give empty sets.  Texts are hashed in small slices, so
    memory follows the longest single text, not the batch.
    """
    group: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        joined = np.frombuffer(b"\n".join([*group, b""]), dtype=np.uint8)
        cuts = np.cumsum([0, *[len(t) + 1 for t in group]])
        yield from _sets_of(joined, cuts, width)

    for text in texts.cast(pa.large_binary()):
        raw = text.as_py() or b""
        if group and size + len(raw) > _SLICE_BYTES:
            yield from flush()
            group, size = [], 0
        group.append(raw)
        size += len(raw)
    if group:
        yield from flush()
