"""Sorting the suffixes of several texts together, to find strings that they share.

Only the places where a whole string starts are sorted, and only by the bytes
of that string: a few bytes at a time, the last ones first, each pass keeping
the order of the one before.  In the suffix array that results, each run of
neighbours that agree in all those bytes is one repeated string.
"""

from __future__ import annotations

import numpy as np

#: Ends each string of a shard; it never occurs in UTF-8.
END = 0xFF


def _leading(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, in their order."""
    value = np.empty(len(text) - 7, np.uint64)
    for offset in range(8):
        value[offset::8] = text[offset:offset + (len(text) - offset) // 8 * 8].view(">u8")
    return value


def stable_order(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Positions in order of their keys, equal ones as they were.

    Key and position are sorted as one number, which is far faster than sorting positions.
    """
    places = np.uint64(64 - key_bits)
    both = (keys << places) | np.arange(len(keys), dtype=np.uint64)
    both.sort()
    both &= (np.uint64(1) << places) - np.uint64(1)
    return both.astype(np.int64)


class Shard:
    """A text and the places in it where strings of ``length`` bytes start: all, or those given."""

    def __init__(self, text: np.ndarray, length: int, starts: np.ndarray | None = None):
        self.text = text
        self.starts = np.arange(max(0, len(text) - length + 1)) if starts is None else starts


def suffix_array(leading: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """``starts`` in order of the ``length`` bytes from each on, as indices into ``starts``."""
    order = np.arange(len(starts))
    most, end = (64 - len(starts).bit_length()) // 8, length
    while end:
        begin = max(0, end - most)
        bits = 8 * (end - begin)
        symbols = leading[starts[order] + begin] >> np.uint64(64 - bits)
        order, end = order[stable_order(symbols, bits)], begin
    return order


def common_strings(shards: list[Shard], length: int) -> list[np.ndarray]:
    """For each shard, a number per start; equal numbers mark equal strings of ``length`` bytes."""
    before = np.cumsum([0, *(len(shard.text) for shard in shards)])
    starts = np.concatenate([shard.starts + offset for shard, offset in zip(shards, before)])
    leading = _leading(np.concatenate([*(shard.text for shard in shards), np.full(8, END, np.uint8)]))
    order = suffix_array(leading, starts, length)
    placed, new = starts[order], np.zeros(len(starts), bool)
    for offset in range(0, length, 8):
        symbols = leading[placed + offset] >> np.uint64(8 * max(0, offset + 8 - length))
        new[1:] |= symbols[1:] != symbols[:-1]
    run = np.empty(len(starts), np.int64)
    run[order] = np.cumsum(new)
    return np.split(run, np.cumsum([len(shard.starts) for shard in shards])[:-1])
