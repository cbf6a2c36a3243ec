"""Words of whole Arrow columns of text, as NumPy arrays.

A word is a run of bytes other than space and the controls 9 to 13.  Words
and runs of words are compared by 64-bit hashes that don't depend on the
place in the text, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on about this many bytes at a time.
SLICE_BYTES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values: every input bit moves all output bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each run ``values[start:end]``, by sums of values times powers of ``base``."""
    powers = np.full(len(values) + 1, base, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    inverse = np.full(len(values) + 1, pow(base, -1, 2**64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts: byte bounds of each, and each text's range of words."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has words first[i] to first[i + 1]

    def hashes(self, which: int = 0) -> np.ndarray:
        """A hash of each word; ``which`` 0 or 1 gives two independent ones."""
        return run_hashes(_BYTE_VALUES[which][self.data], self.starts, self.ends, _BASES[which])

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def bytes_of(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and the bounds of its texts in them."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def lowered_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """As ``bytes_of``, with A-Z turned to a-z."""
    data, bounds = bytes_of(texts)
    return _LOWER[data], bounds


def hashed_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes."""
    return run_hashes(_BYTE_VALUES[0][data], starts, ends, _BASES[0])


def trimmed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of runs of bytes without white space at both ends; equal bounds where nothing is left."""
    inked = np.flatnonzero(~_SPACE[data])
    if not len(inked):
        return starts, starts
    first, last = np.searchsorted(inked, starts), np.searchsorted(inked, ends) - 1
    blank = first > last
    return (np.where(blank, starts, inked[np.minimum(first, len(inked) - 1)]),
            np.where(blank, starts, inked[np.maximum(last, 0)] + 1))


def words_of(texts: pa.StringArray, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """The words of each text; ``lower`` turns A-Z to a-z first, ``gaps`` tells which byte values part words."""
    data, bounds = lowered_bytes(texts) if lower else bytes_of(texts)
    return split_words(data, bounds, gaps)


def split_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = _SPACE) -> Words:
    """The words of texts given as bytes and the bounds of each text."""
    inside = np.append(~gaps[data], False)
    cut = np.zeros(len(data) + 1, bool)  # a text starts here, or the last one ends
    cut[bounds] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def run_of_words(hashes: np.ndarray, starts: np.ndarray, count: int, which: int = 0) -> np.ndarray:
    """Hash of the ``count`` words that begin at each start."""
    return run_hashes(hashes, starts, starts + count, _WORD_BASES[which])


def slices(texts: pa.StringArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts that begin in the same ``most`` bytes."""
    at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // most
    cuts = np.flatnonzero(np.diff(at)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]) if len(texts) else iter(())


def list_column(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """A list column with one array of numbers for each row."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, dtype), *arrays]).astype(dtype))


def strings_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """Runs of bytes as strings."""
    sizes = ends - starts
    bounds = np.append(0, np.cumsum(sizes))
    taken = data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(taken))


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of a figure of each word or byte over each text's range of them."""
    sums = np.append(0, np.cumsum(flags))
    return sums[bounds[1:]] - sums[bounds[:-1]]
