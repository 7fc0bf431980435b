"""Removing passages that an earlier document already has.

A window is ``size`` consecutive words.  Every word covered by a window that also
starts in a document with a smaller id is removed; all windows are judged on the
texts as they came.

1. Each batch of texts sends a sketch of its windows: for every distinct window
   a 32-bit cell, twice if two of its documents have it.
2. The sketches are merged in a count-min sketch, two rows of counters per block
   of the key space.  Counters only overestimate, so a window counted once is
   unique, and no repeated window is lost.
3. Only windows estimated to repeat are grouped exactly, by 64-bit hash, to find
   the smallest document that has each.

The sketch grows with the corpus and lies spread over its blocks; nothing is
broadcast or held as a whole.

Defined results: null and empty texts have no words; a null id is smaller than
all others; rows with equal ids don't remove from each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.arrays import starts_of
from adlake.llm.repeats import NO_ID, RunHashes, among, ask, byte_values, covered, text_batches, with_answers

WINDOW = 13
#: Counters per row and block; a block has about a million windows.
COUNTERS_LOG2 = 23
CELLS = np.dtype("<u4")
OWNED = np.dtype([("key", "<u8"), ("id", "<i8")])
#: Bytes of text per window, at least; only sizes the key space.
BYTES_PER_WORD = 6


def windows(rows: pd.DataFrame, size: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, where windows start (over all texts' words), and their hashes."""
    words = [data.split() for data in rows["data"]]
    counts = np.array([len(text) for text in words], dtype=np.int64)
    joined = b" ".join(word for text in words for word in text) + b" "
    if not counts.sum():
        return words, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = np.r_[0, ends[:-1] + 1]
    hashes = RunHashes(RunHashes(byte_values(joined)).of(starts, ends - starts)).all_of(size)
    to_text_end = np.repeat(starts_of(counts) + counts, counts) - np.arange(counts.sum())
    at = np.flatnonzero(to_text_end >= size)
    return words, at, hashes[at]


def first_owners(rows: pd.DataFrame, words: list, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the lowest id that has each, whether a higher one has it too, and each window's place among them."""
    owner = np.repeat(rows["id"].to_numpy(), [len(text) for text in words])[at]
    order = np.argsort(keys, kind="stable")  # rows come by id, so the lowest id is the first of its key
    ordered, owner = keys[order], owner[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]] if len(keys) else np.zeros(0, dtype=bool)
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.cumsum(first) - 1
    last = np.r_[first[1:], True] if len(keys) else first
    return ordered[first], owner[first], owner[last] > owner[first], place


def cell_of(keys: np.ndarray) -> np.ndarray:
    return keys.astype(CELLS)


def seen_twice(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count-min estimate: which cells have two or more in both rows of counters."""
    repeated = np.ones(len(cells), dtype=bool)
    for factor in (1, 0x9E3779B1):
        counter = (cells * np.uint32(factor)) >> np.uint32(32 - COUNTERS_LOG2)
        repeated &= np.bincount(counter, minlength=1 << COUNTERS_LOG2)[counter] > 1
    return cells, repeated


def owned_earlier(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items' key is also sent with a smaller id."""
    order = np.lexsort((items["id"], items["key"]))
    keys, ids = items["key"][order], items["id"][order]
    first = np.r_[True, keys[1:] != keys[:-1]]
    lowest = ids[first][np.cumsum(first) - 1]
    later = np.empty(len(items), dtype=bool)
    later[order] = ids > lowest
    return items, later


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, n_words, n_removed and ``kept``, its other words joined by one space."""
    batches, n_bytes = text_batches(docs, id_col, text_col)
    n_words = n_bytes // BYTES_PER_WORD

    def sketch(rows: pd.DataFrame, _: list) -> tuple[np.ndarray, np.ndarray]:
        keys, _, shared, _ = first_owners(rows, *windows(rows, size))
        keys = np.repeat(keys, 1 + shared)
        return keys, cell_of(keys)

    def repeated(rows: pd.DataFrame, heard: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, ids, _, _ = first_owners(rows, *windows(rows, size))
        chosen = among(cell_of(keys), heard[0])
        items = np.zeros(chosen.sum(), dtype=OWNED)
        items["key"], items["id"] = keys[chosen], ids[chosen]
        return keys[chosen], items

    def remove(rows: pd.DataFrame, heard: list[np.ndarray]) -> pd.DataFrame:
        words, at, hashes = windows(rows, size)
        keys, ids, _, place = first_owners(rows, words, at, hashes)
        counts = np.array([len(text) for text in words], dtype=np.int64)
        owner = np.repeat(rows["id"].to_numpy(), counts)[at]
        earlier = among(keys, heard[0]["key"])[place] | (owner > ids[place])
        gone = covered(at[earlier], size, counts.sum())
        kept, removed = [], []
        for text, start in zip(words, starts_of(counts)):
            out = gone[start : start + len(text)]
            removed.append(int(out.sum()))
            kept.append(b" ".join(word for word, drop in zip(text, out.tolist()) if not drop) if removed[-1] else b" ".join(text))
        return pd.DataFrame({"id": rows["id"], "n_words": counts, "n_removed": removed, "kept": [k.decode() for k in kept]})

    sketches = ask(batches, None, [CELLS], n_words, sketch, seen_twice)
    owners = ask(batches, sketches, [CELLS, OWNED], n_words // 4, repeated, owned_earlier)
    result = with_answers(batches, owners.withColumn("round", F.lit(0)), [OWNED], remove, "id long, n_words long, n_removed long, kept string")
    return result.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_words", "n_removed", "kept")
