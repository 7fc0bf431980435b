"""Secret scans that weigh who owns a candidate in the whole corpus.

Assignments to password-like names, access key ids and long hexadecimal strings
are always reported.  Other key-like strings are candidates only.  Spark counts
in how many distinct repositories and with how many distinct owners each secret
occurs, whatever kinds of span hold it.  A candidate that many owners share, or that stands in many repositories of few owners, is a copied example or public
text; the rest looks like a live credential and is reported too, also where it
overlaps a certain span.

A span is (start, end) in code points, end exclusive.  Everything runs in
Spark's own expressions; candidates travel as hashes, never in clear.

Defined results: null and empty texts have no spans; repeated rows have equal
spans; a null owner or repository counts as one of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.storage import sent_to_all, stored, written


@dataclass(frozen=True)
class Kind:
    """``secret_group`` of the pattern holds the secret; matches with a shorter one are passed over."""

    name: str
    pattern: str
    secret_group: int
    least: int
    certain: bool = True


#: Where a capital follows a small letter, or letters and digits meet: often in random strings, seldom in words.
CHANGE = r"(?:(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z]))"
KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
    # A run of key characters with a digit, a capital and a small letter.  One with
    # slashes, dashes or underscores also needs four changes close together, which
    # the words of URLs and file paths don't have.
    Kind(
        "key",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
        rf"(?=[A-Za-z0-9+]++(?![/_-])|[A-Za-z0-9+/_-]*?(?:{CHANGE}[A-Za-z0-9+/_-]{{1,5}}){{4}})[A-Za-z0-9+/_-]{{24,}}",
        0,
        24,
        certain=False,
    ),
)
#: A candidate of this many owners or more is no one's secret.
SHARED_OWNERS = 3
#: Nor is one in so many repositories, whoever owns them.  A key in use is copied to a few places at most.
SHARED_REPOSITORIES = 20
REDACTED = "[SECRET]"
BROADCAST_HASHES = 50_000
SPAN = "struct<start:int,kind:int,end:int,hash:string>"


def spans_of(text: Column, kind: Kind) -> Column:
    """All spans of one kind: the gaps between matches and the matches' lengths give their places."""
    pattern = F.lit(kind.pattern)
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(kind.secret_group)).alias("secret"),
    )
    nothing = F.array().cast(f"array<{SPAN}>")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            F.sha2(piece["secret"].cast("binary"), 256).alias("hash"),
        )
        long_enough = F.length(piece["secret"]) >= kind.least
        spans = F.when(long_enough, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.cast(f"array<{SPAN}>").alias("spans"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(kind.pattern), F.aggregate(pieces, start, add, lambda result: result["spans"])).otherwise(nothing)


def find_spans(text: Column | str) -> Column:
    """The certain spans of a text and the candidates, by start and then kind."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    certain = F.concat(*(spans_of(text, kind) for kind in KINDS if kind.certain))
    candidates = F.concat(*(spans_of(text, kind) for kind in KINDS if not kind.certain))
    return F.array_sort(F.concat(certain, candidates))


def is_certain(span: Column) -> Column:
    return span["kind"].isin([i for i, kind in enumerate(KINDS) if kind.certain])


def ownership(found: DataFrame) -> DataFrame:
    """Per hash: n_repositories and n_owners.  Each step is aggregated before it is shuffled."""
    per_repository = found.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    per_owner = per_repository.groupBy("hash", "owner").agg(F.count("*").alias("n"))
    return per_owner.groupBy("hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))


def reported(found: DataFrame) -> DataFrame:
    """Per ``row`` with secrets: ``reported``, an array of (start, kind, end, n_repositories, n_owners).

    ``found`` holds the row, owner, repository and all spans of every text, and is read several times.
    A secret is counted wherever it stands: alone, in an assignment or inside another span.
    """
    each = found.select("owner", "repository", "row", F.explode("spans").alias("span")).withColumn("hash", F.col("span.hash"))
    # Stored, so that Spark can send it to all or split what an example key in every document makes large.
    owned = sent_to_all(stored(ownership(each)), BROADCAST_HASHES)
    own = (F.col("n_owners") < SHARED_OWNERS) & (F.col("n_repositories") < SHARED_REPOSITORIES)
    secrets = each.join(owned, "hash").where(is_certain(F.col("span")) | own)
    span = F.struct("span.start", "span.kind", "span.end", "n_repositories", "n_owners")
    return secrets.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("reported"))


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
) -> DataFrame:
    """Per row: the id and ``spans``, an array of (start, kind, end, n_repositories, n_owners).

    ``kind`` is a place in KINDS.  The numbers say where the span's secret occurs in all texts.
    """
    found = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(owner_col).alias("owner"),
            F.col(repository_col).alias("repository"),
            find_spans(text_col).alias("spans"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    secrets = reported(found)
    spans = F.coalesce("reported", F.array().cast(secrets.schema["reported"].dataType))
    return found.join(secrets, "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def listed(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced."""

    def cut(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        apart = (span["start"] >= so_far["at"]) & ((span["start"] > so_far["at"]) | (so_far["at"] == 0))
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(so_far["out"], gap, F.lit(REDACTED))).otherwise(so_far["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def redact_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id") -> DataFrame:
    """The same rows and columns, with reported spans replaced in the text.

    The rows are stored with their spans, so every text is searched once.  Only texts
    with a span are joined with the verdicts; the others aren't shuffled.
    """
    found = written(
        docs.select(
            F.struct("*").alias("doc"),
            F.col(owner_col).alias("owner"),
            F.col(repository_col).alias("repository"),
            find_spans(text_col).alias("spans"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    plain = found.where(F.size("spans") == 0).select("doc.*")
    text = F.col("doc")[text_col]
    changed = F.when(F.col("reported").isNotNull(), redact(text, F.col("reported"))).otherwise(text)
    replaced = (
        found.where(F.size("spans") > 0)
        .join(reported(found), "row", "left")
        .select(*((changed if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns))
    )
    return plain.unionByName(replaced)
