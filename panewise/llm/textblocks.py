"""Words of many texts at once, found and hashed with vector operations.

Texts arrive as Arrow string columns.  A block is a run of whole texts of
limited total size; its bytes are looked at in place.  Words are maximal runs of
bytes other than the six ASCII white-space characters, which in UTF-8 never
occur inside another character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes in a block, unless one text alone is longer.
BLOCK_BYTES = 1_000_000

SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(SPACES)] = False

# Odd multipliers, so that their powers can be undone modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

# Values hashed together; sums and powers are eight bytes for each of them.
PIECE = 1 << 17

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES):
    """Yield ``(first row, end row, bytes, bounds)`` for runs of whole texts.

    ``bounds`` has one entry more than there are rows.  A null text is empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(len(column), max(first + 1, end))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, word_bounds)``: text ``d`` has words ``word_bounds[d]`` to ``word_bounds[d + 1]``."""
    inside = IS_WORD[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64; those for one piece are kept."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            row = np.full(max(n, PIECE + 1), b, dtype=np.uint64)
            row[0] = 1
            both.append(np.cumprod(row, dtype=np.uint64))
        have = tuple(both)
        if n <= PIECE + 1:
            _powers[base] = have
    return have[0][:n], have[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hashes of ``values[start:end]``, from running sums over pieces of the values.

    Neither starts nor ends may fall.  A hash does not depend on where its span stands.
    """
    out, i = np.zeros(len(starts), dtype=np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, side="right")))
        piece = values[starts[i]:ends[j - 1]]
        low, high = starts[i:j] - starts[i], ends[i:j] - starts[i]
        up, down = powers(base, len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        out[i:j] = mix((sums[high] - sums[low]) * down[low])
        i = j
    return out


def joined_by_one_space(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                        word_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts made of the given words, with one space between two words.

    Returns their bytes and bounds.  Any subset of a block's words may be given,
    with ``word_bounds`` counted over that subset.
    """
    lengths = ends - starts
    sizes = lengths + 1
    last = word_bounds[1:][word_bounds[1:] > word_bounds[:-1]] - 1
    sizes[last] -= 1
    at = np.concatenate(([0], np.cumsum(sizes)))
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
    out = np.full(at[-1], 0x20, dtype=np.uint8)
    gap = np.ones(len(out), dtype=bool)
    space = np.ones(len(starts), dtype=bool)
    space[last] = False
    gap[(at[1:] - 1)[space]] = False
    out[gap] = data[chosen]
    return out, at[word_bounds]
