"""Vectorised word and hash kernels over Arrow string columns.

Tasks see a batch of texts as one flat byte array with row boundaries, so words are found and hashed
with a few NumPy passes instead of one Python object per word. Blocks of whole rows bound the memory
of a batch; one very long text simply makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SPACE = b" \t\n\x0b\x0c\r"
_MULTIPLIER = 0x9E3779B97F4A7C13
_TURN = [np.uint64(x) for x in (30, 27, 31)]
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def byte_class(separators: bytes) -> np.ndarray:
    """A 256-entry table that is true for bytes that belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but white space.
NON_SPACE = byte_class(SPACE)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    h = (h ^ (h >> _TURN[0])) * _MIX[0]
    h = (h ^ (h >> _TURN[1])) * _MIX[1]
    return h ^ (h >> _TURN[2])


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


#: One random number per byte; A-Z share those of a-z, so hashes ignore ASCII case.
BYTE_VALUES = _byte_values()


def _powers(n: int, inverse: bool) -> np.ndarray:
    """The first ``n`` powers of the multiplier, or of its inverse, modulo 2**64."""
    table = np.full(n, pow(_MULTIPLIER, -1, 1 << 64) if inverse else _MULTIPLIER, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


#: Enough for a usual block; those of a longer text are worked out for it and not kept.
_TABLES = [_powers(BLOCK_BYTES * 2, inverse) for inverse in (False, True)]


def _power_table(n: int, inverse: bool = False) -> np.ndarray:
    table = _TABLES[inverse]
    return table if len(table) >= n else _powers(n, inverse)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into blocks of whole rows: (first row, bytes, row boundaries).

    A null text counts as an empty one.
    """
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, flat[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def word_spans(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = NON_SPACE):
    """Starts and ends of all words, and where each row's words begin among them (one more entry than rows)."""
    inside = table[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before[cuts], after[cuts - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` gets the hash of any span."""
    up = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for equal text (ignoring ASCII case) wherever it stands."""
    down = _power_table(len(sums), inverse=True)
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = NON_SPACE):
    """Hashes of all words, and where each row's words begin among them."""
    starts, ends, rows = word_spans(data, bounds, table)
    return span_hashes(running_hash(data), starts, ends), rows


def hash_words(text: str, table: np.ndarray = NON_SPACE) -> np.ndarray:
    """Word hashes of one string, as in ``word_hashes``."""
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), table)[0]


def shingle_hashes(words: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``k`` words, and where each row's runs begin.

    A row with fewer words has its whole sequence as its only run; a row without words has none.
    """
    factors = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(rows)
    if len(words) < k:
        runs = np.zeros(0, np.uint64)
    else:
        runs = words[: len(words) - k + 1] * factors[0]
        for j in range(1, k):
            runs += words[j : len(words) - k + 1 + j] * factors[j]
        runs = mix(runs)
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1], sizes) + np.repeat(rows[:-1], sizes)
    out = runs[np.minimum(at, max(len(runs) - 1, 0))] if len(runs) else np.zeros(len(at), np.uint64)
    for row in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[rows[row] : rows[row + 1]]
        out[begins[row]] = mix(np.array([(own * factors[: len(own)]).sum() + np.uint64(len(own))], np.uint64))[0]
    return out, begins
