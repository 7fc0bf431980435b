"""Quality rules: word counts, repetition, and bands of zstandard ratios.

Repetitive text compresses far better than prose, and random or encoded text
far worse.  Both depend on length, so each length has its own band.  The whole
document and each of its fixed chunks are compressed; a document is kept if
its whole text and nearly all of its chunks fall inside their bands.

Defined results: a null or empty text has no words and fails the base rules.
Repeated rows are judged alike.  Every text is read whole.  Below 256 bytes prose
and encoded text compress alike, so no text is too incompressible there.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (bytes from, lowest ratio, highest ratio) of text size over compressed size.
RATIO_BANDS = ((0, 0.0, 2.0), (256, 1.15, 2.5), (384, 1.25, 2.5), (512, 1.3, 2.5), (1024, 1.35, 3.0), (4096, 1.45, 3.5), (32768, 1.5, 4.0))
CHUNK_BYTES = 4096
#: The share of chunks that may lie outside their band.
MAX_ODD_CHUNKS = 0.2
MIN_WORDS = 10
#: Percent of words that may stand in repeated windows of WINDOW words.
MAX_REPEATED_PERCENT = 20
WINDOW = 5
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "zstd_ratio double, n_chunks long, n_odd_chunks long, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a window of words that occurs twice or more."""
    grams = list(zip(*(words[i:] for i in range(window))))
    times = Counter(grams)
    if len(times) == len(grams):
        return 0
    covered = end = 0
    for at, gram in enumerate(grams):
        if times[gram] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def repeated_lines(data: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def within_band(n_bytes: int, ratio: float) -> bool:
    _, low, high = max(band for band in RATIO_BANDS if band[0] <= n_bytes)
    return low <= ratio <= high


def judge(text: str | None, compress) -> tuple:
    """One row of VERDICT.  ``compress`` turns bytes into compressed bytes."""
    data = (text or "").encode()
    words = data.split()  # bytes split at exactly the six ASCII white-space characters
    n_repeat = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    ratio = len(data) / len(compress(data))
    chunks = [data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    odd = sum(not within_band(len(chunk), len(chunk) / len(compress(chunk))) for chunk in chunks)
    return (
        len(words),
        len(text or "") - sum(data.count(c) for c in WHITE_SPACE),
        sum(data.count(c) for c in SYMBOLS),
        repeated_lines(data),
        n_repeat,
        ratio,
        len(chunks),
        odd,
        base_failed,
        not base_failed and within_band(len(data), ratio) and odd <= MAX_ODD_CHUNKS * len(chunks),
    )


def judge_batch(texts: pd.Series) -> pd.DataFrame:
    compress = zstandard.ZstdCompressor(level=3).compress
    names = [field.split()[0] for field in VERDICT.split(", ")]
    return pd.DataFrame([judge(text, compress) for text in texts], columns=names)


def quality_verdict(text: Column | str) -> Column:
    """A struct of the counts, ratios and verdict of a text; see VERDICT."""
    return F.pandas_udf(judge_batch, VERDICT)(text)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and verdict of every document, one row per input row."""
    return docs.select(F.col(id_col), quality_verdict(text_col).alias("verdict")).select(id_col, "verdict.*")


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return docs.where(quality_verdict(text_col)["kept"])
