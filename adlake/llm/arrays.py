"""Helpers on numpy arrays that hold many rows of different lengths one after the other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, given all lengths."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every row, one row after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - starts_of(lengths), lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like np.unique, which is slower as it hashes first."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def by_size(texts: Sequence[str | None], most: int) -> Iterator[slice]:
    """Slices of consecutive texts of up to ``most`` characters, or one longer text."""
    first = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size > most and at > first:
            yield slice(first, at)
            first, size = at, len(text or "")
    if len(texts) > first:
        yield slice(first, len(texts))
