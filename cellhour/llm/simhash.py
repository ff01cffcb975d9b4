"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint is 64 bits wide; documents whose fingerprints differ in few bits
are near copies.  The comparison keeps fingerprints as bit planes (plane *b*
holds bit *b* of 64 documents in one machine word), so one pass of word
operations counts the differing bits of 64 pairs at once, and a block of pairs
is given up as soon as all of them lie beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.llm.components import connected_components
from cellhour.llm.staging import read_table, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Most fingerprints of one bucket that are compared in one piece.
TILE_ROWS = 2048
# Rows gathered before a comparison pass; larger passes use wider word operations.
PASS_ROWS = 100_000
_PLANES_PER_CHECK = 8


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as an unsigned integer.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words than a shingle is one shingle; a text without words, or
    null, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` and ``fingerprint`` (bigint, the 64 bits as a signed number).

    ``key`` tells apart rows of equal ``doc_id`` and other text.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"), pa.array(values.view(np.int64))], ["doc_id", "key", "fingerprint"])

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), row_key().alias("key"))
    return columns.mapInArrow(hashed, "doc_id bigint, key bigint, fingerprint bigint")


def bucket_masks(max_distance: int) -> list[int]:
    """Bit masks of which two fingerprints within the distance agree on at least one.

    The 64 bits are cut into twice as many runs as bits may differ.  At least
    half the runs are then free of differences, whichever they are.
    """
    if max_distance == 0:
        return [(1 << 64) - 1]
    runs = 2 * max_distance
    edges = [round(i * 64 / runs) for i in range(runs + 1)]
    values = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(values, max_distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 planes of packed bits: lane *i* of plane *b* is bit *b* of value *i*."""
    lanes = -(-len(values) // 64) * 64
    padded = np.zeros(lanes, dtype="<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _close_lanes(planes: np.ndarray, lag: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Lanes *i* among ``wanted`` whose value differs from lane *i + lag* in at most ``radius`` bits.

    ``planes`` carries enough zero words on the right for the lag.
    """
    word, shift = divmod(lag, 64)
    packed = np.packbits(wanted, bitorder="little")
    start = np.zeros(-(-len(packed) // 8) * 8, dtype=np.uint8)
    start[: len(packed)] = packed
    over = ~start.view("<u8")
    live = np.flatnonzero(~over)
    over = over[live]
    counters = [np.zeros(len(live), dtype="<u8") for _ in range(max(1, radius.bit_length()))]
    for first in range(0, 64, _PLANES_PER_CHECK):
        for plane in planes[first : first + _PLANES_PER_CHECK]:
            other = plane[live + word]
            if shift:
                other = (other >> np.uint64(shift)) | (plane[live + word + 1] << np.uint64(64 - shift))
            carry = plane[live] ^ other
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over = over | carry
        open_words = ~_beyond(counters, over, radius)
        kept = open_words != 0
        if not kept.all():
            live, over, counters = live[kept], over[kept], [c[kept] for c in counters]
        if not len(live):
            return live
    inside = ~_beyond(counters, over, radius)
    lanes = np.unpackbits(inside.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    return (live[:, None] * 64 + np.arange(64))[lanes]


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count is above the radius, from the highest counter bit down."""
    above, equal = over, ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above, equal = above | (equal & counters[k]), equal & ~counters[k]
    return above


def _settle(root: np.ndarray) -> np.ndarray:
    while True:
        following = root[root]
        if np.array_equal(following, root):
            return root
        root = following


def linked_roots(groups: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row of its group that close values lead to.

    Rows of a group stand together.  Row *i* is compared with row *i + lag* for
    every lag below the group's size; rows of finished groups drop out as the
    lag grows.
    """
    root = np.arange(len(values))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.repeat(np.diff(np.r_[starts, len(groups)]), np.diff(np.r_[starts, len(groups)]))
    reach = 1
    while (rows := np.flatnonzero(sizes > reach)).size:
        planes = bit_planes(values[rows])
        planes = np.pad(planes, ((0, 0), (0, 2 * reach // 64 + 2)))
        inside = groups[rows]
        for lag in range(reach, min(2 * reach, int(sizes[rows].max()))):
            wanted = np.zeros(len(rows), dtype=bool)
            wanted[:-lag] = inside[:-lag] == inside[lag:]
            near = _close_lanes(planes, lag, wanted, radius)
            a, b = rows[near], rows[near + lag]
            while (apart := root[a] != root[b]).any():
                a, b = a[apart], b[apart]
                root[np.maximum(root[a], root[b])] = np.minimum(root[a], root[b])
                root = _settle(root)
        reach *= 2
    return root


def _compared(radius: int):
    """Turns rows sorted by group into one link per row that joins an earlier one."""
    names = ["part", "bucket", "tile_a", "tile_b"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= PASS_ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = np.stack([table.column(n).to_numpy() for n in names])
                cut = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
                if cut.size:
                    yield from found(table.slice(0, cut[-1] + 1))
                    table = table.slice(cut[-1] + 1)
                held, rows = table.to_batches(), 0
        if held:
            yield from found(pa.Table.from_batches(held))

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = np.stack([table.column(n).to_numpy() for n in names])
        groups = np.cumsum(np.r_[False, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        ids = table.column("doc_id").to_numpy()
        root = linked_roots(groups, table.column("fingerprint").to_numpy().view(np.uint64), radius)
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pa.record_batch([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    return links


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within the distance.

    ``distinct`` holds ``doc_id`` and ``fingerprint``, each fingerprint once.
    Fingerprints meet in buckets of equal masked bits.  A bucket larger than a
    tile is dealt into tiles and every two tiles are compared in a task of their
    own.  Within a comparison each row links to one earlier row only, so the
    number of links follows the number of rows and not of pairs.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in bucket_masks(max_distance)])
    keyed = distinct.select("doc_id", "fingerprint", F.posexplode(masks).alias("part", "mask")).select(
        "doc_id", "fingerprint", "part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket")
    )
    crowded = (
        keyed.groupBy("part", "bucket")
        .count()
        .where(F.col("count") > TILE_ROWS)
        .select("part", "bucket", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = (
        keyed.join(staged(crowded, "crowded-buckets"), ["part", "bucket"], "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "part", "bucket", F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b"),
            "doc_id", "fingerprint",
        )
    )
    keys = ["part", "bucket", "tile_a", "tile_b"]
    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compared(max_distance), "a bigint, b bigint")


def simhash_components(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Groups of near copies: ``doc_id``, ``key``, ``fingerprint`` and ``component_id``.

    One row per row of ``documents``, of which only ``doc_id`` and ``text`` are
    read.  Two documents link when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` that links
    reach.  Texts that are null or hold no word share the fingerprint 0 and link
    like any others.  Rows with a null ``doc_id`` keep their fingerprint, join the
    component of equal or close fingerprints and never name it; it is null if no
    other row does.  An empty table gives no rows.
    """
    marked = staged(fingerprints(documents, shingle_words), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    named = distinct.where("doc_id IS NOT NULL")
    joined = connected_components(near_links(named, max_distance), "a", "b")
    groups = distinct.join(joined, distinct.doc_id == joined.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select("doc_id", "key", "fingerprint", "component_id")


def without_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near copies, that of the smallest id, all columns unchanged."""
    found = simhash_components(documents, shingle_words, max_distance)
    # Groups whose rows all lack an id have no component id; their fingerprint names them.
    unnamed = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = found.groupBy("component_id", unnamed).agg(F.min_by("key", order).alias("key"))
    keyed = documents.withColumn("row key", row_key()).join(kept.select(F.col("key").alias("row key")), "row key", "left_semi")
    return keyed.dropDuplicates(["row key"]).select(*documents.columns)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all documents, with the fingerprint as 16 hexadecimal digits."""
    found = simhash_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
