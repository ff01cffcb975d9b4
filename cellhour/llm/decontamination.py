"""Test items inside documents, by size-partitioned MinHash containment search.

A short item hidden in a long document barely shows in the similarity of the two,
so the search asks how much of the *item* the document holds.  Items are put into
classes by their number of shingles.  Each item is known by its smallest shingle
hashes, as many as its class needs for a document that holds enough of the item to
have at least one of them.  Documents that meet a sketch are then compared with
the item shingle by shingle.  An item too short for a shingle is one itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.llm.staging import read_table, staged

SHINGLE_WORDS = 5
# Least share of an item's shingles that a document must hold.
CONTAINMENT = 0.8
# Shingles of all items that are small enough to send to every executor (about 100 MB).
BROADCAST_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]++"), "")


def _keyed(df: DataFrame, id_column: str) -> DataFrame:
    """``id``, a ``key`` that tells apart rows of equal id and other text, and ``words``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return df.select(F.col(id_column).cast("bigint").alias("id"), text.alias("body")).select(
        "id", F.xxhash64("id", "body").alias("key"), _words(F.col("body")).alias("words")
    )


def _runs(make, length: int) -> Column:
    """One value per run of ``length`` words, null if there are fewer; ``make`` turns the run's words into it."""
    words = F.col("words")
    starts = F.sequence(F.lit(0), F.size(words) - length)
    values = F.transform(starts, lambda i: make(*[F.get(words, i + k) for k in range(length)]))
    return F.when(F.size(words) >= length, values)


def _shingles(make) -> Column:
    """The shingles of an item; one of fewer words is a single run."""
    value = _runs(make, SHINGLE_WORDS)
    for length in range(1, SHINGLE_WORDS):
        value = F.when(F.size("words") == length, _runs(make, length)).otherwise(value)
    return value


def _comparable(make, short_lengths: list[int]) -> Column:
    """A document's runs of all lengths that the shingles of items have."""
    return F.flatten(F.array_compact(F.array(*[_runs(make, length) for length in (SHINGLE_WORDS, *short_lengths)])))


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Sent to every executor if its number of rows allows, else joined by shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_SHINGLES else df


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item`` and ``hash``: the smallest shingle hashes of every item.

    ``items`` has ``key`` and ``words``.  A class holds items of up to twice as many
    shingles as its smallest.  Of an item's *n* shingles a document may lack
    ``(1 - containment) * n``; a sketch is one larger than that for the largest item
    of the class, so no document that qualifies misses all of it.
    """
    hashed = items.select("key", F.array_sort(F.array_distinct(_shingles(F.xxhash64))).alias("hashes"))
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    length = (F.floor(largest * F.lit(1 - containment) + 1e-9) + 1).cast("int")
    return hashed.where("size(hashes) > 0").select(
        F.col("key").alias("item"), F.explode(F.slice("hashes", F.lit(1), length)).alias("hash")
    )


def contained_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Which documents hold which items: ``doc_id``, ``item_id`` and ``containment``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are not read.  ``containment`` is the share of the item's distinct
    runs of five words that the document holds, at least the threshold.  An item of fewer
    words is held if they stand in a row somewhere.  Case, signs and line ends make no
    difference.  Null or empty texts hold nothing, and items without words are never found.  Ids may be null or repeat: rows are judged
    one by one, and each pair of ids is returned once with its largest share.
    """
    texts = _keyed(documents, "doc_id")
    tests = staged(_keyed(items, "item_id").dropDuplicates(["key"]), "items")
    shingle_rows = tests.agg(F.sum(F.greatest(F.lit(1), F.size("words") - SHINGLE_WORDS + 1))).first()[0] or 0
    lengths = tests.select(F.size("words").alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct()
    short = sorted(r["n"] for r in lengths.collect())

    met = texts.select("key", F.explode(_comparable(F.xxhash64, short)).alias("hash"))
    sketches = _small(item_sketches(tests, containment).select("hash").distinct(), shingle_rows)
    candidates = staged(met.join(sketches, "hash", "left_semi").select("key").distinct(), "candidates")

    def joined(*words: Column) -> Column:
        return F.concat_ws(" ", *words)

    wanted = tests.select(
        F.col("id").alias("item_id"), F.col("key").alias("item"), F.array_distinct(_shingles(joined)).alias("shingles")
    ).select("item_id", "item", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = texts.join(candidates, "key", "left_semi").select(
        F.col("id").alias("doc_id"), "key", F.explode(F.array_distinct(_comparable(joined, short))).alias("shingle")
    )
    shares = (
        held.join(_small(wanted, shingle_rows), "shingle")
        .groupBy("doc_id", "key", "item_id", "item", "n")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= F.ceil(F.lit(containment) * F.col("n") - 1e-9))
    )
    return shares.groupBy("doc_id", "item_id").agg(F.max(F.col("shared") / F.col("n")).alias("containment"))


def without_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold none of the items, all their columns unchanged.

    Rows that share their id with a document that holds an item go with it.
    """
    marked = contained_items(documents, items, containment).select(F.col("doc_id").alias("found_id")).distinct()
    return documents.join(marked, documents["doc_id"].eqNullSafe(marked["found_id"]), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
