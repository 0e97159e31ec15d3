"""Words, shingles and character n-grams of many texts at once, as numpy arrays.

The functions work on the UTF-8 bytes of an Arrow batch laid end to end, so a batch costs
a few array operations instead of a Python step per word. Words are the runs of bytes
other than ASCII white space; hashes ignore the case of A-Z. Arrays that hold eight bytes
per text byte are built in blocks, so a very long text needs no more memory than many
short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble of unsigned integers."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mixed((_LOWER.astype(np.uint64) + np.uint64(1)) * _ODD)
_CODES[_GAP] = 0


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text begins and ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, at, held = texts.buffers()
    if not len(texts) or at is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(at, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def parts(texts: pa.Array, most_bytes: int = 2 * BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch that hold about ``most_bytes`` of text each, whole texts only."""
    _, bounds = joined(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


class Words:
    """The words of a batch of texts: byte ranges, the text each stands in, and hashes."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = joined(texts)
        solid = ~_GAP[self.data]
        edge = np.zeros(len(solid) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.zeros(len(solid), dtype=bool)
        before[1:] = solid[:-1]
        before[edge[:-1]] = False
        self.starts = np.flatnonzero(solid & ~before)
        after = np.zeros(len(solid), dtype=bool)
        after[:-1] = solid[1:]
        after[edge[1:]] = False
        self.ends = np.flatnonzero(solid & ~after) + 1
        #: Words of text i are those from ``first[i]`` to ``first[i + 1]``.
        self.first = np.searchsorted(self.starts, self.bounds)
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        begin = 0
        while begin < len(out):
            end = max(begin + 1, int(np.searchsorted(self.ends, self.starts[begin] + BLOCK_BYTES, "right")))
            starts = self.starts[begin:end] - self.starts[begin]
            span = self.data[self.starts[begin]:self.ends[end - 1]]
            place = np.arange(len(span)) - np.repeat(starts, np.diff(starts, append=len(span)))
            powers = np.full(int(place.max()) + 1, _ODD)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            out[begin:end] = np.add.reduceat(_CODES[span] * powers[place], starts)
            begin = end
        return mixed(out)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words inside a text, and where each text's runs begin and end.

        A text with fewer words gives its whole word sequence as one run.
        """
        total = len(self.hashes)
        counts = np.diff(self.first)
        left = np.repeat(self.first[1:], counts) - np.arange(total)
        runs = np.zeros(total, dtype=np.uint64)
        for k in range(min(size, total)):
            place = np.uint64(k * int(_ODD) % 2**64)
            runs[:total - k] += np.where(left[:total - k] > k, mixed(self.hashes[k:] + place), np.uint64(0))
        whole = left >= size
        short = np.flatnonzero((counts > 0) & (counts < size))
        whole[self.first[short]] = True
        kept = np.concatenate([[0], np.cumsum(whole)])
        return mixed(runs[whole]), kept[self.first]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending order."""
    hashes, first = Words(texts).shingles(size)
    return [np.unique(hashes[first[i]:first[i + 1]]) for i in range(len(texts))]


def folded(texts: pa.Array) -> pa.Array:
    """Texts in lower case, letters beyond ASCII included."""
    return pc.utf8_lower(pc.fill_null(texts, ""))


def gram_blocks(data: np.ndarray, bounds: np.ndarray, size: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets (below 2**bits) of every run of ``size`` bytes inside a text, block by block.

    Yields the texts' numbers and the buckets; runs that would cross two texts are left out.
    """
    last = len(data) - size + 1
    for begin in range(0, max(last, 0), BLOCK_BYTES):
        end = min(begin + BLOCK_BYTES, last)
        value = np.zeros(end - begin, dtype=np.uint64)
        for k in range(size):
            value = value * np.uint64(257) + data[begin + k:end + k]
        value *= _ODD
        value >>= np.uint64(64 - bits)
        cuts = bounds[(bounds > begin) & (bounds < end + size - 1)]
        text = np.searchsorted(bounds, begin, "right") - 1 + np.zeros(end - begin, dtype=np.int64)
        inside = np.ones(end - begin, dtype=bool)
        if len(cuts):
            steps = np.bincount(cuts[cuts < end] - begin, minlength=end - begin)
            text += np.cumsum(steps)
            for k in range(1, size):
                crossing = cuts - begin - k
                inside[crossing[(crossing >= 0) & (crossing < end - begin)]] = False
        yield text[inside], value[inside].astype(np.int64)
