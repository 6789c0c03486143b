"""Vectorised text helpers shared by the corpus operators.

They work on the UTF-8 bytes of an Arrow string column.  All separators used
by the operators are ASCII, so byte positions never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Documents are handled in runs of about this many bytes, so that the 64-bit
# work arrays stay within a few megabytes.
RUN_BYTES = 1 << 19

_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return raw_bytes(pc.fill_null(column.cast(pa.large_string()), ""))


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    body = np.frombuffer(body, np.uint8) if body is not None else np.empty(0, np.uint8)
    return body[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut rows into runs of about ``limit`` bytes (at least one row each): first row, end row, bytes, offsets."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, RUN_BYTES * 2)
        steps = []
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            steps.append(np.multiply.accumulate(table))
        _powers[:] = steps
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes; ``span_hash`` reads the hash of any span from them."""
    forward = _power_tables(len(data) + 1)[0]
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * forward[: len(data)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``start`` to ``end`` (exclusive); equal text gives an equal hash wherever it stands."""
    back = _power_tables(len(sums))[1]
    return mix((sums[end] - sums[start]) * back[start])


def gram_hash(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes."""
    n = max(0, len(sums) - size)
    back = _power_tables(len(sums))[1]
    return mix((sums[size : size + n] - sums[:n]) * back[:n])


def word_spans(data: np.ndarray, separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first word (n + 1 values).

    ``separator`` says for each of the 256 byte values whether it separates words.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    edges = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(edges & inside[1:]), np.flatnonzero(edges & inside[:-1])
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word must not run on into the next row
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Space and the control characters tab to carriage return.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Every ASCII character other than digits and lower-case letters.
NOT_ALNUM = np.array([c < 128 and not (48 <= c <= 57 or 97 <= c <= 122) for c in range(256)])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each row, and each row's first shingle (n + 1 values).

    A row with fewer words has one shingle: its whole word sequence.  A row without words has none.
    """
    counts = np.diff(first)
    n = np.where(counts == 0, 0, np.maximum(1, counts - size + 1))
    starts = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(n, out=starts[1:])
    at = np.repeat(first[:-1] - starts[:-1], n) + np.arange(starts[-1])
    stop = np.repeat(first[1:], n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + np.where(at + k < stop, padded[at + k], np.uint64(k + 1))
    return mix(total), starts
