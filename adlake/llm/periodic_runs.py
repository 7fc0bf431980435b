"""Periodic runs of words: the same few words over and over.

A run is a stretch of consecutive words with smallest period p (words p apart are
identical) that is at least ``times`` periods long and that no neighbouring word
extends.  They are found by a dictionary of basic factors:

1. Every stretch of 1, 2, 4, 8, ... words gets a number, equal stretches of a text
   the same one.  Numbers of twice the length come from pairs of numbers, and
   stretches that occur once in their text are left out of all longer ones.
2. Within a run, the next occurrence of a stretch lies one period further on.  So
   neighbouring stretches whose next occurrences are equally far away, and no
   further than twice their length, form an arithmetic progression that proposes
   a period.
3. Proposals are extended as far as the period holds.  Of equal stretches the
   smallest period stays.

The work grows with n log n in the words of a text.  Texts are read whole, and many
short ones at once.

Defined results: null and empty texts have no words and no runs; repeated rows have
equal runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.llm.arrays import by_size, starts_of

LEAST_WORDS = 6
TIMES = 4
#: Characters of text that are looked at together.
CHARS_AT_ONCE = 2_000_000


def proposals(place: np.ndarray, step: np.ndarray, length: int, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of progressions: neighbouring places with the same step to their next occurrence."""
    order = np.argsort(place)
    place, step = place[order], step[order]
    firsts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1] + 1) | (step[1:] != step[:-1])][: len(place)])
    lasts = np.r_[firsts[1:], len(place)][: len(firsts)] - 1
    start, end, period = place[firsts], place[lasts] + step[firsts] + length, step[firsts]
    long_enough = end - start >= np.maximum(least, times * period)
    return start[long_enough], end[long_enough], period[long_enough]


def periodic_runs(words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS, times: int = TIMES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and period; ``owner`` tells each word's text, in order."""
    n = len(words)
    found = []
    at, names, length = np.arange(n), words, 1
    while len(at):
        order = np.argsort(names, kind="stable")
        place, ordered = at[order], names[order]
        same = (ordered[1:] == ordered[:-1]) & (owner[place[1:]] == owner[place[:-1]])
        step = np.diff(place)
        near = same & (step <= 2 * length)
        found.append(proposals(place[:-1][near], step[near], length, least, times))
        again = np.r_[same, False] | np.r_[False, same]
        number = np.full(n, -1, dtype=np.int64)
        number[place[again]] = np.r_[0, np.cumsum(~same)][again]
        at = np.flatnonzero(number[: max(0, n - length)] >= 0)
        at = at[(number[at + length] >= 0) & (owner[at + length] == owner[at])]
        names = number[at] * n + number[at + length]
        length *= 2
    start, end, period = (np.concatenate(parts) if found else np.zeros(0, dtype=np.int64) for parts in (zip(*found) if found else ((), (), ())))
    start, end = extended(words, owner, start, end, period)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def extended(words: np.ndarray, owner: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Moves both ends outwards, a word at a time, while the period holds within the text."""
    while True:
        before = np.maximum(start - 1, 0)
        more = (start > 0) & (owner[before] == owner[start]) & (words[before] == words[before + period])
        if not more.any():
            break
        start = start - more
    while True:
        after = np.minimum(end, len(words) - 1)
        more = (end < len(words)) & (owner[after] == owner[start]) & (words[after] == words[after - period])
        if not more.any():
            return start, end
        end = end + more


def runs_of_texts(texts: list[str | None], least: int, times: int) -> pd.DataFrame:
    """Per text: starts, lengths and periods of its runs, and its words without repetitions."""
    split = [(text or "").encode().split() for text in texts]  # bytes: ASCII white space only
    counts = np.array([len(words) for words in split], dtype=np.int64)
    firsts, owner = starts_of(counts), np.repeat(np.arange(len(split)), counts)
    every = np.empty(int(counts.sum()), dtype=object)
    every[:] = [word for words in split for word in words]
    numbers = pd.factorize(every)[0].astype(np.int64)
    start, end, period = periodic_runs(numbers, owner, least, times)
    change = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    repeated = np.cumsum(change[:-1]) > 0
    bounds = np.searchsorted(start, np.r_[firsts, len(numbers)])
    rows = []
    for i, words in enumerate(split):
        own, first = slice(bounds[i], bounds[i + 1]), firsts[i]
        if bounds[i] < bounds[i + 1]:
            words = [word for word, drop in zip(words, repeated[first : first + counts[i]].tolist()) if not drop]
        rows.append((start[own] - first, (end - start)[own], period[own], b" ".join(words).decode()))
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def find_runs(text: Column | str, least: int = LEAST_WORDS, times: int = TIMES) -> Column:
    """A struct of ``starts`` (word numbers from 0), ``lengths`` and ``periods`` of all runs, and the text ``collapsed``.

    The collapsed text has the words that no run holds after its first period,
    joined by one space.
    """

    def runs(texts: pd.Series) -> pd.DataFrame:
        parts = [runs_of_texts(texts.iloc[part].tolist(), least, times) for part in by_size(texts, CHARS_AT_ONCE)]
        return pd.concat(parts, ignore_index=True) if parts else runs_of_texts([], least, times)

    schema = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"
    return F.pandas_udf(runs, schema)(text)
