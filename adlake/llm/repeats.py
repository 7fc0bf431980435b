"""Finding what repeats across all texts without moving every position.

Texts are gathered into batches of a few megabytes.  A batch asks about its
distinct keys (hashes of what might repeat), sorted and cut into blocks of the
key space; a block hears all batches and tells each which of its keys repeat.
So a key costs a few bytes, equal keys of a batch are merged before they travel,
and a text copied into a third of the corpus costs each batch one key.

Batches are rebuilt in each round from one shuffle of the texts, which Spark
reuses.  Answers name keys, so the order of rows in a batch is free.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 2_000_000
PARTITION_BYTES = 12_000_000
KEYS_PER_BLOCK = 1_000_000
#: Stands for a null id, and so comes first.
NO_ID = -(1 << 63)
MULTIPLIER = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def powers(size: int, multiplier: int) -> np.ndarray:
    """multiplier ** 0, 1, 2, ... modulo 2 ** 64."""
    steps = np.full(size, multiplier, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spreads every bit of the keys over all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys = (keys ^ (keys >> np.uint64(shift))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(31))


class RunHashes:
    """64-bit hashes of any runs of a sequence, from the sums of values times powers."""

    def __init__(self, values: np.ndarray) -> None:
        size = 1 << max(16, int(len(values)).bit_length())  # few sizes, so powers are kept
        self.back = powers(size, pow(MULTIPLIER, -1, 1 << 64))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(size, MULTIPLIER)[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The hashes of all runs of one length, by their start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])


def byte_values(data: bytes) -> np.ndarray:
    """A random-looking 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))[np.frombuffer(data, dtype=np.uint8)]


def text_batches(docs: DataFrame, id_col: str, text_col: str, batch_bytes: int = BATCH_BYTES) -> tuple[DataFrame, int]:
    """Rows (batch, id, data) dealt by batch, and the bytes of all texts."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = size // batch_bytes + 1
    rows = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(n)).alias("batch"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"),
    )
    return rows.repartition(n * batch_bytes // PARTITION_BYTES + 1, "batch"), size


Read = Callable[[pd.DataFrame, list[np.ndarray]], object]


def with_answers(batches: DataFrame, answers: DataFrame | None, kinds: list[np.dtype], read: Read, schema: str) -> DataFrame:
    """Applies read(rows by id, what each round so far answered) to each batch.

    ``kinds`` are the types of the answers, by round.
    """

    def first_round(rows: pd.DataFrame) -> pd.DataFrame:
        return read(rows.sort_values("id", ignore_index=True), [])

    def later_round(rows: pd.DataFrame, heard: pd.DataFrame) -> pd.DataFrame:
        joined = [np.frombuffer(b"".join(heard["said"][heard["round"] == i]), dtype=kind) for i, kind in enumerate(kinds)]
        return read(rows.sort_values("id", ignore_index=True), joined)

    grouped = batches.groupBy("batch")
    if answers is None:
        return grouped.applyInPandas(first_round, schema)
    return grouped.cogroup(answers.groupBy("batch")).applyInPandas(later_round, schema)


def ask(
    batches: DataFrame,
    answers: DataFrame | None,
    kinds: list[np.dtype],
    n_keys: int,
    question: Callable[[pd.DataFrame, list[np.ndarray]], tuple[np.ndarray, np.ndarray]],
    answer: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """One round of questions and answers.

    question(rows, earlier answers) gives a batch's sorted keys and, for each,
    an item to send.  answer(items) gets all items sent to a block and returns
    them, perhaps with a remark, and which of them go back to the batch that
    sent them.  ``kinds`` are the types of the items of each round, this one's
    last; ``n_keys`` is about how many items there are in all.
    """
    n_blocks = n_keys // KEYS_PER_BLOCK + 1

    def asked(rows: pd.DataFrame, heard: list[np.ndarray]) -> pd.DataFrame:
        keys, items = question(rows, heard)
        blocks = ((keys >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
        own, firsts = np.unique(blocks, return_index=True)
        parts = [part.tobytes() for part in np.split(items, firsts[1:])] if len(keys) else []
        return pd.DataFrame({"block": own.astype(np.int64), "batch": rows["batch"].iloc[0], "items": parts})

    def answered(asked: pd.DataFrame) -> pd.DataFrame:
        items = np.frombuffer(b"".join(asked["items"]), dtype=kinds[-1])
        ends = np.cumsum(asked["items"].map(len).to_numpy() // kinds[-1].itemsize)
        items, back = answer(items)
        said = [part[chosen].tobytes() for part, chosen in zip(np.split(items, ends[:-1]), np.split(back, ends[:-1]))]
        return pd.DataFrame({"batch": asked["batch"], "round": len(kinds) - 1, "said": said})

    questions = with_answers(batches, answers, kinds[:-1], asked, "block long, batch long, items binary")
    return questions.groupBy("block").applyInPandas(answered, "batch long, round int, said binary").where(F.octet_length("said") > 0)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the known ones."""
    known = np.sort(known)
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def keys_and_repeats(keys: np.ndarray) -> np.ndarray:
    """The sorted keys, each at most twice: enough to count to two."""
    keys = np.sort(keys)
    return keys if len(keys) < 3 else keys[np.r_[True, True, keys[2:] != keys[:-2]]]


def covered(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n places lie in a window of this size that starts at one of the distinct ``at``."""
    change = np.zeros(n + 1, dtype=np.int64)
    change[at] += 1
    change[at + size] -= 1
    return np.cumsum(change[:-1]) > 0
