"""Byte-level BPE encoding and decoding with a pair occurrence index.

A batch of texts is encoded together.  Its distinct words lie in one array of
symbols.  The index maps each mergeable pair to all its positions in the batch;
the active ranks are applied in ascending order, each to all of its positions
at once, and the pairs that this makes or breaks update the lists they touch.
Positions whose pair has changed since are dropped when their rank's turn comes.

Token ids are packed as little-endian unsigned 32-bit integers, the form in
which training shards store them.

Defined results: a null or empty text has no tokens; equal texts get equal
tokens; decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.llm.arrays import by_size, ranges, sorted_distinct, starts_of

#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space beside a space, or at either end.
SPACE_RUN = re.compile(r"\s | \s|^ | $")
#: Characters of text that are encoded together.
BATCH_CHARS = 6_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others are numbered from 256.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@dataclass
class Vocabulary:
    first_ids: np.ndarray  # the token of each single byte
    pairs: np.ndarray  # left id << 32 | right id, sorted
    pair_ranks: np.ndarray  # the rank of each of ``pairs``
    merges: np.ndarray  # by rank: left, right and merged id
    token_bytes: np.ndarray  # the bytes of all tokens, one after the other
    token_sizes: np.ndarray  # by id
    special: dict[str, int]  # texts that are one token
    token_starts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.token_starts = starts_of(self.token_sizes)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads the ``tokenizer.json`` form."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        letters = byte_letters()
        of_letter = {letter: byte for byte, letter in enumerate(letters)}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in content["model"]["merges"]], dtype=np.int64)
        made_at = dict(zip(merges[:, 2].tolist(), range(len(merges))))
        if any(made_at.get(part, -1) >= rank for rank, merge in enumerate(merges.tolist()) for part in merge[:2]):
            raise ValueError("a merge comes before the merges that make its parts")
        pairs = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(pairs)
        tokens = {i: bytes(of_letter[c] for c in token) for token, i in ids.items()}
        tokens |= {i: token.encode() for token, i in special.items()}
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        return cls(
            first_ids=np.array([ids[letter] for letter in letters], dtype=np.int64),
            pairs=pairs[order],
            pair_ranks=order,
            merges=merges,
            token_bytes=np.frombuffer(b"".join(listed), dtype=np.uint8),
            token_sizes=np.array([len(token) for token in listed]),
            special=special,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where it is none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], -1)


def every_other_in_runs(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of positions that overlap in runs (aaa has aa twice), the first, third, ... of each run."""
    goes_on = np.r_[False, after[:-1] == at[1:]]
    index = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(goes_on, 0, index))
    return at[(index - run_start) % 2 == 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words, one word after the other, and how many each word has."""
    sizes = np.array([len(word) for word in words], dtype=np.int64)
    symbols = vocabulary.first_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    n = len(symbols)
    # Neighbours within a word; n stands for none and has symbol -1.
    symbols = np.r_[symbols, -1]
    following, preceding = np.arange(1, n + 2), np.arange(-1, n)
    ends = np.cumsum(sizes) - 1
    following[ends], preceding[starts_of(sizes)] = n, n
    following[n] = n

    occurrences: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def note(at: np.ndarray) -> None:
        """Adds the pairs that start at these positions to the index."""
        at = at[following[at] < n]
        ranks = vocabulary.ranks(symbols[at], symbols[following[at]])
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        bounds = np.r_[0, np.flatnonzero(np.diff(ranks)) + 1, len(ranks)].tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in occurrences:
                occurrences[rank] = []
                heapq.heappush(active, rank)
            occurrences[rank].append(at[start:end])

    note(np.arange(n))
    while active:
        rank = heapq.heappop(active)
        left, right, merged = vocabulary.merges[rank].tolist()
        lists = occurrences.pop(rank)
        at = lists[0] if len(lists) == 1 else sorted_distinct(np.concatenate(lists))
        at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
        if left == right:
            at = every_other_in_runs(at, following[at])
        if not len(at):
            continue
        gone = following[at]
        symbols[at], symbols[gone] = merged, -1
        following[at] = following[gone]
        preceding[following[at]] = at
        before = preceding[at]
        before = before[before < n]
        note(sorted_distinct(np.concatenate([at, before])))

    alive = symbols[:n] >= 0
    counts = np.add.reduceat(alive, starts_of(sizes), dtype=np.int64) if len(sizes) else sizes
    return symbols[:n][alive], counts


def pieces_of(text: str) -> list[str]:
    """Cuts a text before each space between two words; no word spans such a cut.

    Where white space comes in runs, the space may belong to either side, so the text stays whole.
    """
    if SPACE_RUN.search(text):
        return [text]
    first, *others = text.split(" ")
    return [first, *(" " + piece for piece in others)]


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> list[bytes]:
    """The packed token ids of each text."""
    seen: defaultdict[str, int] = defaultdict(count().__next__)
    special = re.compile("|".join(map(re.escape, vocabulary.special)) or "(?!)")
    in_texts = []
    for text in texts:
        pieces: list[int] = []
        at = 0
        for found in special.finditer(text or ""):
            pieces += map(seen.__getitem__, pieces_of(text[at : found.start()]))
            pieces.append(-1 - vocabulary.special[found[0]])
            at = found.end()
        pieces += map(seen.__getitem__, pieces_of((text or "")[at:]))
        in_texts.append(np.array(pieces, dtype=np.int64))

    words = [WORDS.findall(piece) for piece in seen]
    tokens, counts = merge_words([word.encode() for piece in words for word in piece], vocabulary)
    # From tokens of a word to tokens of a piece; a special token is a piece of its own behind the others.
    own = list(vocabulary.special.values())
    before = np.r_[0, np.cumsum(counts)]
    bounds = before[np.r_[0, np.cumsum([len(piece) for piece in words])].astype(np.int64)]
    counts = np.r_[np.diff(bounds), np.ones(len(own), dtype=np.int64)]
    tokens, starts = np.r_[tokens, own].astype("<u4"), starts_of(counts)
    packed = []
    for pieces in in_texts:
        for index, token in enumerate(own, len(words)):
            pieces[pieces == -1 - token] = index
        packed.append(tokens[ranges(starts[pieces], counts[pieces])].tobytes())
    return packed


def decode_ids(packed: bytes | None, vocabulary: Vocabulary) -> str:
    ids = np.frombuffer(packed or b"", dtype="<u4").astype(np.int64)
    sizes = vocabulary.token_sizes[ids]
    return vocabulary.token_bytes[ranges(vocabulary.token_starts[ids], sizes)].tobytes().decode("utf-8", "replace")


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """The packed token ids of a text column."""

    def encoded(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        return pd.Series([ids for part in by_size(values, BATCH_CHARS) for ids in encode_texts(values[part], vocabulary)])

    return F.pandas_udf(encoded, "binary")(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of a column of packed token ids."""

    def decoded(packed: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(one, vocabulary) for one in packed], dtype=object)

    return F.pandas_udf(decoded, "string")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """A struct of the packed ``ids`` of a text column and what they decode to, ``decoded``."""

    def both(texts: pd.Series) -> pd.DataFrame:
        values = texts.tolist()
        ids = [one for part in by_size(values, BATCH_CHARS) for one in encode_texts(values[part], vocabulary)]
        return pd.DataFrame({"ids": ids, "decoded": [decode_ids(one, vocabulary) for one in ids]})

    return F.pandas_udf(both, "ids binary, decoded string")(text)
