"""Removing every long string of bytes that also starts anywhere else.

All suffixes are ordered by a radix sort, most significant digit first, but only
as deep as the threshold of ``size`` bytes.  Suffixes that stay in one group to
that depth start equal strings, and a group of one is left out of later passes.

The digits are chosen so that neighbouring suffixes travel together.  The first
digit of a suffix is its least block: of all blocks of BLOCK bytes in its first
``size`` bytes, the one with the lowest hash.  It depends on those bytes only.
Suffixes in a row with the same block in the same place form a run.

1. The first pass groups runs by their least block.  Each batch of texts sends a
   block once, with the hash of all bytes that the run's strings cover, or a mark
   if its own runs differ there.  If all runs with a block agree, they repeat as a
   whole; a line that every text has costs each batch one item.
2. Where runs agree in the block only, the second pass orders their suffixes one
   by one, by the hash of all ``size`` bytes.

Matches never cross texts.  Defined results: null and empty texts have no bytes;
repeated rows remove each other's long strings entirely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.arrays import ranges, starts_of
from adlake.llm.repeats import NO_ID, RunHashes, among, ask, byte_values, covered, keys_and_repeats, mix, text_batches, with_answers

SIZE = 200
BLOCK = 64
#: A batch takes some 60 times its bytes while its suffixes are cut into runs.  By chance
#: batches are up to a quarter larger than this; beyond 2 ** 21 bytes they take more.
BATCH_BYTES = 1_600_000
RUNS = np.dtype([("digit", "<u8"), ("rest", "<u8"), ("state", "u1")])
#: How runs with one digit compare: there is one, all are equal, or they differ.
ONE, EQUAL, DIFFERENT = 0, 1, 2
SUFFIXES = np.dtype("<u8")


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    n = len(values) - width + 1
    filled = np.r_[values, np.full(-len(values) % width, np.iinfo(values.dtype).max, dtype=values.dtype)].reshape(-1, width)
    to_right = np.minimum.accumulate(filled, axis=1).ravel()
    to_left = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_left[:n], to_right[width - 1 : width - 1 + n])


class Suffixes:
    """The suffixes of a batch that are long enough, in runs."""

    def __init__(self, rows: pd.DataFrame, size: int) -> None:
        self.data = b"".join(rows["data"])
        self.lengths = rows["data"].map(len).to_numpy().astype(np.int64)
        long_enough = np.maximum(self.lengths - size + 1, 0)
        at = ranges(starts_of(self.lengths), long_enough)
        self.hashes = RunHashes(byte_values(self.data))
        if not len(at):
            self.starts = self.counts = at
            self.digits = self.rests = np.zeros(0, dtype=np.uint64)
            return
        n, block = len(at), min(BLOCK, size)
        blocks = self.hashes.all_of(block)
        least = sliding_min(blocks, size - block + 1)
        # A run ends with its text, with another least block, or as its own block is left behind.
        ends = np.r_[least[1:] != least[:-1], True]
        ends |= blocks[: len(least)] == least
        del blocks
        ends = ends[at]
        ends[np.cumsum(long_enough[long_enough > 0]) - 1] = True
        firsts = np.r_[0, np.flatnonzero(ends[:-1]) + 1]
        self.starts = at[firsts]
        del at, ends
        self.counts = np.diff(np.r_[firsts, n])
        self.digits = mix(least[self.starts])  # the least hashes are all low, and blocks of the key space go by height
        self.rests = self.hashes.of(self.starts, self.counts + size - 1)


def compare_runs(digits: np.ndarray, rests: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
    """A row of RUNS per distinct digit, by digit."""
    order = np.argsort(digits)
    digits, rests = digits[order], rests[order]
    firsts = np.flatnonzero(np.r_[True, digits[1:] != digits[:-1]][: len(digits)])
    found = np.zeros(len(firsts), dtype=RUNS)
    if len(firsts):
        found["digit"], found["rest"] = digits[firsts], np.minimum.reduceat(rests, firsts)
        differ = np.maximum.reduceat(rests, firsts) != found["rest"]
        found["state"] = np.where(differ, DIFFERENT, np.diff(np.r_[firsts, len(digits)]) > 1)
        if states is not None:
            found["state"] = np.maximum(found["state"], np.maximum.reduceat(states[order], firsts))
    return found


def first_pass(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tells each batch how the runs of all batches compare, where there is more than one."""
    found = compare_runs(runs["digit"], runs["rest"], runs["state"])
    marked = runs.copy()
    marked["state"] = found["state"][np.searchsorted(found["digit"], runs["digit"])]
    return marked, marked["state"] > ONE


def in_groups(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, place, count = np.unique(suffixes, return_inverse=True, return_counts=True)
    return suffixes, count[place] > 1


def drop_repeated_bytes(docs: DataFrame, size: int = SIZE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, n_bytes, n_removed, n_spans and ``kept``, its remaining bytes."""
    batches, n_bytes = text_batches(docs, id_col, text_col, BATCH_BYTES)

    def send_runs(rows: pd.DataFrame, _: list) -> tuple[np.ndarray, np.ndarray]:
        found = Suffixes(rows, size)
        items = compare_runs(found.digits, found.rests)
        return items["digit"], items

    def suffixes_in(found: Suffixes, runs: np.ndarray, state: int) -> np.ndarray:
        """Where the suffixes start whose runs the first pass found in this state."""
        chosen = among(found.digits, runs["digit"][runs["state"] == state])
        return ranges(found.starts[chosen], found.counts[chosen])

    def send_suffixes(rows: pd.DataFrame, heard: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = Suffixes(rows, size)
        keys = keys_and_repeats(found.hashes.of(suffixes_in(found, heard[0], DIFFERENT), size))
        return keys, keys

    def remove(rows: pd.DataFrame, heard: list[np.ndarray]) -> pd.DataFrame:
        found = Suffixes(rows, size)
        at = suffixes_in(found, heard[0], DIFFERENT)
        at = at[among(found.hashes.of(at, size), heard[1])]
        at = np.r_[at, suffixes_in(found, heard[0], EQUAL)]  # a run has one state, so none twice
        data = np.frombuffer(found.data, dtype=np.uint8)
        gone = covered(at, size, len(data))
        result = []
        for start, length in zip(starts_of(found.lengths).tolist(), found.lengths.tolist()):
            out = gone[start : start + length]
            n_spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
            result.append((length, int(out.sum()), n_spans, data[start : start + length][~out].tobytes()))
        return pd.DataFrame(result, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(id=rows["id"])

    runs = ask(batches, None, [RUNS], n_bytes // 32, send_runs, first_pass)
    suffixes = ask(batches, runs, [RUNS, SUFFIXES], n_bytes // 8, send_suffixes, in_groups)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    result = with_answers(batches, runs.unionByName(suffixes), [RUNS, SUFFIXES], remove, schema)
    return result.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
