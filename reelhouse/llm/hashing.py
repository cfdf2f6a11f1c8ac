"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken together up to so many bytes. A task needs about 50 bytes of memory for each.
BATCH_BYTES = 512 << 10
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
STEP = np.uint64(0xC2B2AE3D27D4EB4F)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of several texts in a row."""

    data: np.ndarray  # the bytes of all texts
    hashes: np.ndarray  # one per word
    text_of: np.ndarray  # the number of the text that holds each word
    first: np.ndarray  # where the words of each text begin, and the total at the end
    bounds: np.ndarray  # where the bytes of each text begin, and the total at the end


def mix(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit spread over the whole number."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``BATCH_BYTES``, nulls as empty texts. A longer text comes alone."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + BATCH_BYTES, "right")) - 1)
        yield texts.slice(low, high - low)
        low = high


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of ``texts`` (from ``slices``): runs of anything but ASCII white space. ``lower`` lower-cases A-Z."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]  # a word never runs on into the next text
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(begins, bounds)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    # A polynomial of each word's bytes, one byte of every word at a time, the longest words last.
    hashes = np.zeros(len(begins), np.uint64)
    order = np.argsort(begins - ends, kind="stable")
    sizes = (ends - begins)[order]
    value, at = hashes[order], begins[order]
    step, live = 0, len(order)
    while live and step < 32:
        value[:live] = value[:live] * BASE + data[at[:live] + step] + np.uint64(1)
        step += 1
        live = int(np.searchsorted(-sizes, -step, "left"))
    for i in range(live):  # few words are this long
        tail = data[at[i] + step : at[i] + sizes[i]].tobytes()
        value[i] ^= np.uint64(int.from_bytes(_digest(tail), "little"))
    hashes[order] = value
    return Words(data, mix(hashes), text_of, first, bounds)


def _digest(data: bytes) -> bytes:
    import hashlib

    return hashlib.blake2b(data, digest_size=8).digest()


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of ``size`` words inside a text, and the number of its first word."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, np.uint64)
    for i in range(size):
        value = value * STEP + found.hashes[i : i + n]
    at = np.flatnonzero(found.text_of[:n] == found.text_of[size - 1 :])
    return mix(value[at]), at
