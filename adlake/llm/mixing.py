"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Its rate is target over size: the
whole part of the rate is copies that every document certainly gets, and the
rest is filled by a sample.  In a Pareto order sample each document draws a
uniform number u and ranks by

    (u / (1 - u)) / (p / (1 - p))

where p is its inclusion probability; the sample is the lowest ranks.  Here p
grows with a document's length up to FULL_ODDS_WORDS, so that scraps are
taken less often than full documents.  The sample's size is fixed in words: it
ends at the document that brings the source nearest to its target.

The order is never sorted as a whole.  Ranks are mapped into [0, 1) and summed
in fine bins; only the documents of the one bin per source that holds the cut
are ordered, so a source with most of the rows is spread over all tasks.

Defined results: a null text has size 0 and is never sampled; null is a source
of its own and comes last; an empty table gives an empty mix.  The draw depends
on the id, the text's size and hash, so reruns agree and equal rows share a draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlake.llm.storage import sent_to_all, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 2
BINS = 1 << 14
#: Documents of this many words or more are all as likely to be sampled.
FULL_ODDS_WORDS = 50
BROADCAST_SOURCES = 100_000


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights by position: sources in code-point order, null last, take turns.

    ``sources`` has one row per source and is sorted in parallel: each range of
    sources is numbered on its own and shifted by the sizes of the ranges before.
    """
    spark = sources.sparkSession
    order = F.col("source").asc_nulls_last()
    ranged = stored(
        sources.repartitionByRange(order).sortWithinPartitions(order).withColumn("at", F.monotonically_increasing_id())
    )
    part = F.shiftright("at", 33)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy(part.alias("part")).agg(F.count("*").alias("n"))  # one row per partition
    starts = starts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    position = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in cycle)), (position % len(cycle) + 1).cast("int"))
    return ranged.join(F.broadcast(starts), part == starts["part"]).select(*sources.columns, weight.alias("weight"))


def word_targets(sources: DataFrame, share: float, max_copies: float = MAX_COPIES) -> DataFrame:
    """Adds ``target``: words per source, by weight, at most max_copies times its size.

    ``sources`` has source, source_size and weight.  What a full source cannot
    take is shared again among the others by weight, until none is above.
    The driver only sees one row of totals per turn.
    """
    full = F.col("source_size") * max_copies
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:
        capped = full <= F.col("weight") * per_weight
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(capped, full)), F.lit(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        level = max(per_weight, (share * words - taken) / weight) if weight else per_weight
        if level <= per_weight * (1 + 1e-12):
            break
        per_weight = level
    return sources.withColumn("target", F.least(full.cast("double"), F.col("weight") * per_weight))


def pareto_rank(probability: Column, draw: Column) -> Column:
    """The Pareto order mapped into [0, 1): q / (1 + q), rising with q; 0 for the certain."""
    odds = draw / (1 - draw)
    q = odds * (1 - probability) / probability
    return F.when(probability >= 1, F.lit(0.0)).otherwise(q / (1 + q))


def by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null is a source like any other."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def inclusion(size: Column) -> tuple[Column, Column]:
    """The probability and Pareto rank of a row joined with its source's plan."""
    share = F.least(extent(size) * F.col("rest") / F.col("extent_words"), F.lit(1.0))
    probability = F.when(F.col("extent_words") > 0, share).otherwise(0.0)
    return probability, F.when(probability > 0, pareto_rank(probability, F.col("draw")))


def extent(size: Column) -> Column:
    """A document's weight in the draw: it grows with its length up to FULL_ODDS_WORDS."""
    return F.least(size / FULL_ODDS_WORDS, F.lit(1.0))


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: how many copies every document gets, and the last rank that gets one more.

    ``sized`` has source, size and draw (uniform in (0, 1)) of each document;
    ``targets`` has source, source_size and target.
    """
    size = F.col("size")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + 1e-9)
    # Summed over a source, probability * size is what it still needs, save where probabilities stop at 1.
    extents = sized.groupBy("source").agg(F.sum(extent(size) * size).alias("extent_words"))
    plan = by_source(targets.select("source", "source_size", "target"), extents).withColumns(
        {"whole": whole, "rest": F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0))}
    )
    plan = sent_to_all(stored(plan), BROADCAST_SOURCES)
    probability, rank = inclusion(size)
    ranked = by_source(sized, plan).where(probability > 0).withColumn("rank", rank).withColumn("bin", F.floor(F.col("rank") * BINS))

    before = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    cut_bins = (
        ranked.groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(before.orderBy("bin")), F.lit(0)))
        .where("before < rest and before + words >= rest")
        .select("source", F.col("bin").alias("cut_bin"), "before")
    )
    # Within the bin of the cut, a row belongs to the sample if most of it lies before the target.
    words_before = F.col("before") + F.coalesce(F.sum("size").over(before.orderBy("rank")), F.lit(0))
    cuts = (
        by_source(ranked, sent_to_all(stored(cut_bins), BROADCAST_SOURCES))
        .where("bin = cut_bin")
        .withColumn("inside", words_before + size / 2 <= F.col("rest"))
        .groupBy("source", "cut_bin")
        .agg(F.max(F.when(F.col("inside"), F.col("rank"))).alias("last_in_bin"))
    )
    return by_source(plan, cuts, "left")


def planned_copies(size: Column) -> Column:
    """How often the mix takes a row that is joined with its source's plan."""
    _, rank = inclusion(size)
    # Without a cut the whole source is needed.
    inside = F.col("cut_bin").isNull() | (F.floor(rank * BINS) < F.col("cut_bin")) | (rank <= F.col("last_in_bin"))
    sampled = F.coalesce(rank.isNotNull() & inside, F.lit(False))
    return (F.col("whole") + F.when(sampled, 1).otherwise(0)).cast("int")


def plan_mix(sized: DataFrame, share: float, cycle: tuple[float, ...]) -> DataFrame:
    sources = cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), cycle)
    plan = stored(sampling_plan(sized, stored(word_targets(sources, share))))
    return sent_to_all(plan, BROADCAST_SOURCES)


def draw_of(id_col: str, text_col: str, seed: int) -> Column:
    """A number in (0, 1) that depends on the row's id and text."""
    return (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)


def mix_sizes(
    docs: DataFrame,
    share: float = 1.5,
    cycle: tuple[float, ...] = (3, 1, 2),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Per row: id, source, size, source_size, target and copies.

    ``share`` is the size of the mix over the size of the corpus.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            draw_of(id_col, text_col, seed).alias("draw"),
        )
    )
    return by_source(sized, plan_mix(sized, share, cycle)).select(
        "id", "source", "size", "source_size", "target", planned_copies(F.col("size")).alias("copies")
    )


def mix_documents(
    docs: DataFrame,
    share: float = 1.5,
    cycle: tuple[float, ...] = (3, 1, 2),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its columns unchanged.

    Only the plan, a row per source, is joined; texts aren't shuffled.
    """
    sizes = {"source": F.col(source_col), "size": word_count(text_col), "draw": draw_of(id_col, text_col, seed)}
    rows = docs.select(F.struct("*").alias("row"), *(column.alias(name) for name, column in sizes.items()))
    planned = by_source(rows, plan_mix(stored(rows.select("source", "size", "draw")), share, cycle))
    copies = F.explode(F.array_repeat("row", planned_copies(F.col("size"))))
    return planned.select(copies.alias("row")).select("row.*")
