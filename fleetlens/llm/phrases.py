"""Fingerprints of texts from the phrases of a Lempel-Ziv parse.

The parse cuts a text into phrases, each the shortest piece not met before.
Texts that compress well together have many phrases in common, so the
overlap of their phrase sets tells how alike they are.  It is estimated from
the smallest hash in each of a fixed number of bins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.words import mixed

BINS = 128  # a power of two; one byte each
_EMPTY = 255
_BASE = np.uint64(0x9FB21C651E98DF25)


def phrase_keys(text: bytes) -> np.ndarray:
    """Each phrase of the parse as 256 times its prefix phrase's number plus its last byte.

    Phrases are numbered from 1 as they appear; 0 is the empty prefix.
    """
    numbers: dict[int, int] = {}
    find = numbers.get
    prefix = last = 0
    for byte in text:
        key = prefix | byte
        prefix = find(key)
        if prefix is None:
            last += 256
            numbers[key] = last
            prefix = 0
    return np.fromiter(numbers, np.int64, len(numbers))


def phrase_hashes(keys: np.ndarray, base: np.uint64 = _BASE) -> np.ndarray:
    """Hash of each phrase's bytes, the same in every text.

    A phrase's hash is ``base`` times its prefix's plus the last byte; in each
    pass all phrases take up the prefix of their prefix.
    """
    prefix = np.append(0, keys >> 8)
    value = np.append(0, (keys & 255) + 1).astype(np.uint64)
    factor = np.full(len(prefix), base)
    while prefix.any():
        value += factor * value[prefix]
        factor *= factor[prefix]
        prefix = prefix[prefix]
    return mixed(value[1:])


def signature(text: bytes) -> bytes:
    """The smallest phrase hash of each bin, cut to a byte; 255 for an empty bin."""
    hashes = np.sort(phrase_hashes(phrase_keys(text)))
    bins = (hashes >> np.uint64(57)).astype(np.int64)
    used, first = np.unique(bins, return_index=True)
    out = np.full(BINS, _EMPTY, np.uint8)
    out[used] = (hashes[first] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(_EMPTY)
    return out.tobytes()


def phrase_fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as binary; a null text has that of an empty one."""
    @F.arrow_udf("binary")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([signature((text.as_py() or "").encode()) for text in texts], pa.binary())

    return fingerprint(text)


def phrase_likeness(one: Column, other: Column) -> Column:
    """Estimated share of common phrases, from 0 to 1, of two fingerprints.

    Equal fingerprints give 1, also those of two empty texts.
    """
    @F.pandas_udf("double")
    def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, BINS) for side in (a, b))
        used = ((left != _EMPTY) | (right != _EMPTY)).sum(axis=1)
        same = ((left == right) & (left != _EMPTY)).sum(axis=1)
        return pd.Series(np.where(used > 0, same / np.maximum(used, 1), 1.0))

    return likeness(one, other)
