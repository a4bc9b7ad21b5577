"""Words and their hashes, found in the UTF-8 bytes of whole Arrow text columns.

Every function works on one flat byte array that holds the texts of several
documents, with ``offsets[i]:offsets[i + 1]`` the bytes of document ``i``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes, which bounds the working
# arrays (8 bytes a character) whatever the batch holds.  One longer document is
# a run by itself.
CHUNK_BYTES = 2 << 20

_CODES = np.arange(256)
SPACE_BYTES = (_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D))
NON_SPACE_BYTES = ~SPACE_BYTES
DIGIT_BYTES = (_CODES >= 0x30) & (_CODES <= 0x39)
UPPER_BYTES = (_CODES >= 0x41) & (_CODES <= 0x5A)
LOWER_BYTES = (_CODES >= 0x61) & (_CODES <= 0x7A)
# Letters (after lower-casing), digits and every character beyond ASCII.
WORD_BYTES = DIGIT_BYTES | LOWER_BYTES | (_CODES >= 0x80)
TO_LOWER = np.where(UPPER_BYTES, _CODES + 32, _CODES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_chunks(
    batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with their text bytes and offsets; NULL is empty text."""
    if not batch.num_rows:
        return
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Start and end of every run of ``word_bytes``, and each document's first word index."""
    inside = word_bytes[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SliceHasher:
    """64-bit hashes of any slices of one byte array, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        powers = np.full(len(data) + 1, _BASE_INVERSE, np.uint64)
        powers[0] = 1
        self._undo = np.cumprod(powers, out=powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def ragged_index(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenated ranges ``starts[i] .. starts[i] + counts[i]``."""
    total = np.cumsum(counts)
    shift = starts - (total - counts)
    return np.repeat(shift, counts) + np.arange(total[-1] if len(total) else 0)


def rolling_grams(hashes: np.ndarray, first: np.ndarray, size: int):
    """Hash of every ``size`` consecutive words of one document.

    Returns the hashes, the index of each one's first word, and each document's
    first gram index.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begins = ragged_index(first[:-1], counts)
    grams = hashes[begins]
    for step in range(1, size):
        grams = mix(grams * np.uint64(_BASE) + hashes[begins + step])
    return grams, begins, np.concatenate([[0], np.cumsum(counts)])
