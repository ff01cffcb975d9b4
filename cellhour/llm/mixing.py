"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equal length.  Slot *i* looks up the *i*-th
golden-ratio point in the cumulative weights of the sources, so every stretch of
the mix, long or short, holds the sources close to their weights.  The documents of
each source are shuffled, laid end to end and cut into equal blocks; the *r*-th slot of
a source takes its *r*-th block, until the source's target is met.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellhour.llm.staging import read_table, staged

# Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# Words in the mix for each word in the documents.
TOTAL_SHARE = 1.5
# Most times a source's words may be taken.
MOST_REPEATS = 2
BLOCK_WORDS = 1024
SHUFFLE_SEED = 17

_GOLDEN = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class Target:
    """One source's part of the mix, in words."""

    source: str | None
    size: int
    words: float


def source_targets(
    sizes: dict[str | None, int],
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> list[Target]:
    """Share out the mix by weight, sources in code-point order and null last.

    A source stops at ``most_repeats`` times its size; what it cannot take is shared
    again among the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    words: dict[str | None, float] = {}
    rest, free = total_share * sum(sizes.values()), list(order)
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most_repeats * sizes[s]]
        for s in full or free:
            words[s] = float(most_repeats * sizes[s]) if full else unit * weight[s]
        rest -= sum(words[s] for s in full)
        free = [s for s in free if s not in words]
    return [Target(s, sizes[s], words[s]) for s in order]


def running_starts(df: DataFrame, group: str, value: Column, stretch: Column, order: list[str]) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the rows of the group that come before.

    Rows are ordered by ``stretch`` and then ``order``.  Sums within stretches and the
    sums of whole stretches are added up apart, so no task sees a whole group.
    """
    marked = df.withColumn("stretch", stretch).withColumn("value", value)
    sums = marked.groupBy(group, "stretch").agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(group, "stretch", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy(group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = marked.withColumn("inside", F.coalesce(F.sum("value").over(within), F.lit(0)))
    return placed.join(bases, [group, "stretch"]).withColumn("start", F.col("base") + F.col("inside")).drop(
        "stretch", "value", "base", "inside"
    )


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


@dataclass(frozen=True)
class Mix:
    """Documents with their place in the source's shuffled order, and the pieces each slot takes."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SHUFFLE_SEED, **rules) -> Mix:
    """Mix all documents by their sources; ``rules`` go to :func:`source_targets`.

    ``Mix.documents`` holds ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, and the keys
    ``number`` (of the source) and ``start``.  ``Mix.pieces`` holds for every ``slot``
    the words it takes: ``number``, ``start`` and ``size`` of the document, ``pass`` (how often
    the source was gone through before), ``first_word`` and ``words``.  Documents without words have no pieces.  The same rows and seed give the
    same mix, in whatever order the rows are stored.  Sources are few enough for
    their sizes to be listed on the driver: each has a weight of its own.
    """
    spark = documents.sparkSession
    sized = staged(documents.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size")), "sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: size for s, (size, _) in totals.items()}, **rules)
    numbers = spark.createDataFrame(
        [(i, t.source, t.size, t.words) for i, t in enumerate(targets)], "number int, source string, source_size bigint, target double"
    )
    stretches = 1 << math.isqrt(max(1, sum(n for _, n in totals.values()))).bit_length()
    known = sized.join(F.broadcast(numbers), sized.source.eqNullSafe(numbers.source)).drop(numbers.source)
    shuffled = known.withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
    laid = staged(
        running_starts(shuffled, "number", F.col("size"), F.pmod("place", F.lit(stretches)), ["place", "doc_id", "size"]).drop("place"),
        "laid-out",
    )

    slots = schedule(spark, targets, block_words)
    ends = spark.createDataFrame([(i, int(t.words)) for i, t in enumerate(targets) if t.words >= 1], "number int, end bigint")
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("end") / F.col("source_size")).cast("int") - 1))
    taken = (
        laid.where("size > 0")
        .join(F.broadcast(ends), "number")
        .withColumn("pass", passes)
        .withColumn("from", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("end")))
        .where("from < to")
        .withColumn("rank", F.explode(F.sequence(F.expr(f"from div {block_words}"), F.expr(f"(to - 1) div {block_words}"))))
        .withColumn("first", F.greatest("from", F.col("rank") * block_words))
        .select(
            "number", "rank", "start", "size", "pass", (F.col("first") - F.col("from")).alias("first_word"),
            (F.least("to", (F.col("rank") + 1) * block_words) - F.col("first")).alias("words"),
        )
    )
    return Mix(laid, slots.join(taken, ["number", "rank"]).select("slot", "number", "start", "size", "pass", "first_word", "words"))


def schedule(spark: SparkSession, targets: list[Target], block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot``, the ``number`` of its source and its ``rank`` among the source's slots.

    A source gets as many slots as its target has blocks.  The points give each source that
    number but for a few: slots past a target are left out, and missing ones come at the end.
    """
    bounds, total = [], 0.0
    for t in targets:
        total += t.words
        bounds.append(total)
    if total < 1:
        return spark.createDataFrame([], "slot bigint, number int, rank bigint")
    slots = math.ceil(total / block_words)
    blocks = [math.ceil(int(t.words) / block_words) for t in targets]
    point = F.pmod((F.col("slot") + 1) * F.lit(_GOLDEN), F.lit(1.0)) * F.lit(total)
    passed = F.filter(F.array(*[F.lit(b) for b in bounds[:-1]] or [F.lit(total)]), lambda b: b <= point)
    drawn = spark.range(slots).toDF("slot").select("slot", F.size(passed).alias("number"))
    stretch = F.expr(f"slot div {math.isqrt(slots) + 1}")
    ranked = running_starts(drawn, "number", F.lit(1), stretch, ["slot"]).select("slot", "number", F.col("start").alias("rank"))
    wanted = staged(ranked.where(F.col("rank") < F.get(F.array(*map(F.lit, blocks)), F.col("number"))), "slots")
    counts = {r["number"]: r["n"] for r in wanted.groupBy("number").agg(F.count("*").alias("n")).collect()}
    # Their number grows with the sources and only with the logarithm of the slots.
    missing = sorted((rank, i) for i, n in enumerate(blocks) for rank in range(counts.get(i, 0), n))
    late = [(slots + place, i, rank) for place, (rank, i) in enumerate(missing)]
    return wanted.unionAll(spark.createDataFrame(late, "slot bigint, number int, rank bigint"))


def taken_words(mix: Mix) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` words."""
    keys = ["number", "start", "size"]
    taken = mix.pieces.groupBy(*keys).agg(F.sum("words").alias("taken"))
    return mix.documents.join(taken, keys, "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mixed_documents(documents: DataFrame, **rules) -> DataFrame:
    """The documents of a mix in its order, each as often as the mix takes it, all columns unchanged.

    Documents stay whole: one that is taken in part comes if that is at least half of it,
    which moves a source by half a document at most.  A document stands where the slots
    reach it, so its second copy is as far from the first as the source is long.
    """
    mix = mix_sources(documents, **rules)
    keys = ["number", "start", "size"]
    passes = mix.pieces.groupBy(*keys, "pass").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    # Rows alike in id, source and size share what was taken from them.
    copies = (
        mix.documents.join(passes, keys)
        .groupBy("doc_id", "source", "size", "pass")
        .agg(F.avg("words").alias("words"), F.min("slot").alias("slot"))
        .where(2 * F.col("words") >= F.col("size"))
        .select("slot", F.struct("doc_id", "source", "size").alias("taken"))
    )
    rows = documents.select(
        F.struct("*").alias("row"), F.struct("doc_id", "source", word_count(F.col("text")).alias("size")).alias("document")
    )
    placed = rows.join(copies, F.col("document").eqNullSafe(F.col("taken")))
    return placed.orderBy("slot", "document").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return taken_words(mix_sources(read_table(spark, data_dir, "documents"))).drop("source")
