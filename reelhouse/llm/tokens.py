"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A batch of texts is one byte buffer.  Words are runs of bytes of one class,
and their hashes come from a running polynomial sum over the buffer, so no
Python code runs per word.  Bytes of 0x80 and above belong to characters
outside ASCII, which all classes here count as word characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256).astype(np.uint64)
# Texts are taken in groups of about this many bytes, a longer text on its own.
GROUP_BYTES = 4_000_000

_ASCII = np.arange(256)
LOWER = np.where((_ASCII >= 65) & (_ASCII <= 90), _ASCII + 32, _ASCII).astype(np.uint8)
SPACE = (_ASCII == 0x20) | ((_ASCII >= 0x09) & (_ASCII <= 0x0D))
# Classes for ``words``: 0 separates, and a word is a run of one other class.
NOT_SPACE = np.where(SPACE, 0, 1).astype(np.uint8)
ALNUM = (
    ((_ASCII >= 48) & (_ASCII <= 57)) | ((_ASCII >= 65) & (_ASCII <= 90))
    | ((_ASCII >= 97) & (_ASCII <= 122)) | (_ASCII >= 128)
).astype(np.uint8)
ALNUM_OR_SIGNS = np.where(SPACE, 0, 2 - ALNUM).astype(np.uint8)

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        n = 1 << n.bit_length()

        def table(base: int) -> np.ndarray:
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        _powers = table(_BASE), table(_BASE_INVERSE)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """Words of a group of texts in reading order; ``text`` is each word's text number."""

    text: np.ndarray
    hash: np.ndarray
    prefix: np.ndarray | None
    n_texts: int

    def first_words(self) -> np.ndarray:
        """Where each text's words begin, and where the last text's end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def text_groups(texts: pa.Array, max_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into groups: first row, end row, bytes and each text's end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield first, end, data[ends[first]:ends[end]], ends[first + 1:end + 1] - ends[first]
        first = end


def words(data: np.ndarray, ends: np.ndarray, classes: np.ndarray,
          lower: bool = True, prefix_bytes: int = 0) -> Words:
    """Hash every word of the texts that end at ``ends`` in the byte buffer ``data``.

    With ``prefix_bytes``, the hash of each word's first bytes is given too.
    """
    n = len(data)
    kind = classes[data]
    change = np.empty(n + 1, bool)
    change[0] = change[n] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:n])
    change[ends[ends < n]] = True
    edges = np.flatnonzero(change)
    starts, stops = edges[:-1], edges[1:]
    if n:
        inside = kind[starts] > 0
        starts, stops = starts[inside], stops[inside]
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[LOWER[data] if lower else data] * power[:n], out=sums[1:])

    def span(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((sums[b] - sums[a]) * inverse[a])

    prefix = span(starts, np.minimum(stops, starts + prefix_bytes)) if prefix_bytes else None
    return Words(np.searchsorted(ends, starts, "right"), span(starts, stops), prefix, len(ends))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring words, in order."""
    return mix(a * np.uint64(3) + b * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
