"""Words of whole text columns as 64-bit hashes, computed batch-wise with numpy.

Splitting and hashing run over the contiguous UTF-8 buffer of an Arrow batch, so
no Python object is made per word. Equal words get equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the temporary arrays whatever a text's length.
BLOCK = 1 << 17
_PLACES = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that all bits depend on all bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257))
_PLACE = mix(np.arange(1001, 1001 + _PLACES)) | np.uint64(1)

#: Byte classes: white space is 0x20 and 0x09 to 0x0D; letters are A-Z, a-z and everything beyond ASCII.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text takes about ``max_bytes`` (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + max_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text in them (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE,
               cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text.

    ``breaks`` tells which bytes part words; ``cuts`` are further places at which a word ends and the next begins.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A text may end in the middle of a run of letters that the next text goes on with.
    cuts = np.unique(offsets[1:-1] if cuts is None else np.concatenate([offsets[1:-1], cuts]))
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    lengths = ends - starts
    out = np.empty(len(starts), np.uint64)
    total, at = np.cumsum(lengths), 0
    while at < len(starts):
        base = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, base + BLOCK, "right")))
        size, first = lengths[at:to], np.concatenate([[0], np.cumsum(lengths[at:to])[:-1]])
        place = np.arange(size.sum()) - np.repeat(first, size)
        value = _BYTE[data[place + np.repeat(starts[at:to], size)]]
        if size.max() > _PLACES:
            value = value * (np.uint64(2) * (place // _PLACES).astype(np.uint64) + np.uint64(1))
            place = place % _PLACES
        out[at:to] = np.add.reduceat(value * _PLACE[place], first)
        at = to
    return mix(out + lengths.astype(np.uint64))


def text_word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of each text, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_spans(data, offsets)
    return hash_spans(LOWER[data] if lower else data, starts, ends), before


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words (runs may cross texts; callers mask those)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += words[k : k + n] * _PLACE[k]
    return mix(out)
