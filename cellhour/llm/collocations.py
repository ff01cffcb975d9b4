"""Phrases whose words come together more often than their parts would suggest.

Texts are parsed into chunks that begin at trigger words, which a hash of the word
names.  The same passage is so cut in the same places wherever it stands, and a
dictionary holds every distinct chunk once, with the number of times it occurs.  Each
chunk also holds the first words of the next one, so every phrase lies whole in some
chunk; it is counted in the one where it begins.  Phrases are then counted in the
dictionary instead of the texts, the short ones first: a phrase can only be frequent if
all its parts are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellhour.llm.staging import read_table, staged

UNKNOWN_LANGUAGE = "und"
# Longest phrases, in words.
LONGEST = 3
# Least number of times a phrase occurs.
LEAST_COUNT = 10
# Phrases reported per language.
REPORTED = 2_000
# A phrase counts as part of a longer one that occurs at least so many times in a hundred of its own.
PART_PERCENT = 50
# One word in about so many is a trigger.
TRIGGER_EVERY = 24
# Words counted at a time in a task.
WORDS_AT_A_TIME = 2_000_000
# Words whose kind a task remembers while it cuts texts.
REMEMBERED_WORDS = 1_000_000
# Bits of the table that shows which phrases are frequent.  A full table costs time, not results.
TABLE_BITS = 26
# Parts in which a language's phrases are ranked before they are ranked together.
RANKED_PARTS = 64

CHUNKS = "lang string, chunk string"
COUNTS = "lang string, phrase string, slot bigint, n bigint"

# Stands at the end of each piece of text; no word holds this sign.
_END = b"\n"
_SIGNS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", _END * 9 + b" ")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: bytes) -> list[bytes]:
    """Words with A to Z in lower case, and a sign after the last word of each piece."""
    tokens: list[bytes] = []
    for piece in text.lower().translate(_SIGNS).split(_END):
        if words := piece.split():
            tokens += words
            tokens.append(_END)
    return tokens


class _Triggers(dict):
    """Remembers of each word whether a chunk begins with it."""

    def __missing__(self, word: bytes) -> bool:
        self[word] = trigger = word != _END and zlib.crc32(word) % TRIGGER_EVERY == 0
        return trigger


def _chunks(text: bytes, triggers: _Triggers) -> list[bytes]:
    """A text's chunks, each with the ``LONGEST - 1`` words or signs that follow it."""
    tokens = _tokens(text)
    starts = list(compress(range(len(tokens)), map(triggers.__getitem__, tokens)))
    if tokens and (not starts or starts[0]):
        starts.insert(0, 0)
    ends = [*starts[1:], len(tokens)]
    tokens += [_END] * (LONGEST - 1)
    return [b" ".join(tokens[a : b + LONGEST - 1]) for a, b in zip(starts, ends)]


def chunk_dictionary(documents: DataFrame) -> DataFrame:
    """Every distinct chunk of a language (``lang``, ``chunk``) and its frequency ``n``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triggers = _Triggers()
        for batch in batches:
            langs, chunks = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found = _chunks(text.as_py(), triggers)
                chunks += found
                langs += [lang] * len(found)
            if len(triggers) > REMEMBERED_WORDS:
                triggers.clear()
            yield pa.record_batch([pa.array(langs, pa.string()), pa.array(chunks, pa.binary()).cast(pa.string())], ["lang", "chunk"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = documents.select(lang, F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(parse, CHUNKS).groupBy("lang", "chunk").agg(F.count("*").alias("n"))


class _Numbers(dict):
    """Numbers the words of one language, all languages sharing one list of words."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]]):
        super().__init__({_END: 0})
        self._lang, self._words = lang, words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self._words)
        self._words.append((self._lang, word))
        return number


def _count(langs: list[str], chunks: list[list[bytes]], times: list[int], length: int, frequent: list[np.ndarray]) -> pa.RecordBatch:
    """Phrases of ``length`` words that begin in the chunks, with their frequency.

    ``frequent`` has a table of frequent phrases for every shorter length; a phrase
    with a part that is missing there is left out.
    """
    words: list[tuple[str, bytes]] = [("", _END)]
    numbers = {lang: _Numbers(lang, words) for lang in set(langs)}
    lengths = np.array([len(c) for c in chunks])
    ids = np.fromiter((i for lang, c in zip(langs, chunks) for i in map(numbers[lang].__getitem__, c)), np.int64, lengths.sum())
    weight = np.repeat(np.array(times, np.int64), lengths)
    for back in range(1, LONGEST):
        # Phrases that begin in the overlap are counted in the next chunk.
        weight[np.cumsum(lengths) - back] = 0
    prints = np.array([zlib.crc32(word, zlib.crc32(lang.encode())) for lang, word in words], np.uint64) * _MULTIPLIER

    at = np.flatnonzero(ids)
    label, mark = ids[at], prints[ids[at]]
    for known, table in enumerate(frequent, 1):
        slot = mark >> np.uint64(64 - TABLE_BITS)
        kept = (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
        at, label, mark = at[kept], label[kept], mark[kept]
        # A longer phrase is frequent only if the part that begins one word later is too.
        first = np.flatnonzero(np.diff(at) == 1)
        last = ids[at[first] + known]
        label = pd.factorize(label[first] * len(words) + last)[0]
        mark = (mark[first] ^ mark[first] >> np.uint64(29)) * _MULTIPLIER + prints[last]
        at = at[first]
    begun = weight[at] > 0
    at, label, mark = at[begun], label[begun], mark[begun]
    n = np.bincount(label, weight[at])
    place = np.zeros(len(n), np.int64)
    place[label] = np.arange(len(label))
    place, n = place[n > 0], n[n > 0].astype(np.int64)
    begin = at[place]
    names = pa.array([word for _, word in words], pa.binary()).cast(pa.string())
    phrase = names.take(pa.array(ids[begin]))
    for i in range(1, length):
        phrase = pc.binary_join_element_wise(phrase, names.take(pa.array(ids[begin + i])), " ")
    lang = pa.array([lang for lang, _ in words]).take(pa.array(ids[begin]))
    slot = (mark[place] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return pa.record_batch([lang, phrase, pa.array(slot), pa.array(n)], ["lang", "phrase", "slot", "n"])


def phrase_counts(dictionary: DataFrame, length: int, frequent: list[np.ndarray]) -> DataFrame:
    """``lang``, ``phrase``, ``slot`` and ``n`` of all phrases of a length whose parts are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, chunks, times, size = [], [], [], 0
        for batch in batches:
            for lang, chunk, n in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                langs.append(lang)
                chunks.append(chunk.split(b" "))
                times.append(n)
                size += len(chunks[-1])
                if size >= WORDS_AT_A_TIME:
                    yield _count(langs, chunks, times, length, frequent)
                    langs, chunks, times, size = [], [], [], 0
        if chunks:
            yield _count(langs, chunks, times, length, frequent)

    counted = dictionary.select("lang", "chunk", "n").mapInArrow(count, COUNTS)
    return counted.groupBy("lang", "phrase").agg(F.min("slot").alias("slot"), F.sum("n").alias("n"))


def _frequent_table(counts: DataFrame) -> np.ndarray:
    """A bit for every slot that a frequent phrase falls in; its size does not depend on the data."""
    bits = counts.groupBy(F.shiftright("slot", 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")
    )
    found = bits.toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(documents: DataFrame, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words that occur at least ``least_count`` times in a
    language (``lang``, ``phrase``, ``n``), and the number of words of each language."""
    dictionary = staged(chunk_dictionary(documents), "chunks")
    levels, tables = [], []
    for length in range(1, LONGEST + 1):
        counts = phrase_counts(dictionary, length, tables)
        if length == 1:
            counts = staged(counts, "words")
            totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
        levels.append(staged(counts.where(F.col("n") >= least_count), "phrases"))
        if length < LONGEST:
            tables.append(_frequent_table(levels[-1]))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionAll(level)
    return frequent.select("lang", "phrase", "n"), totals


def _joined(words: str, first, length) -> F.Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of two or three words that stand out most in each language.

    ``documents`` has ``text`` and ``lang``; a null ``lang`` is a language of its own,
    ``und``, and a null text counts as empty.  Words are parted by spaces and tabs, phrases
    do not cross the signs ``. , ; : ! ?`` or line ends, and A to Z count as a to z.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and ``r``
    times; its score is 1,000,000 a² / (l r), rounded down, for the cut where that is
    lowest.  A phrase that mostly occurs inside a longer frequent one is left out.  Returns
    ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``; ties go to the higher ``a``, then to the phrase that comes
    first.  Texts without such a phrase give no rows.
    """
    frequent, totals = frequent_phrases(documents, least_count)
    words = F.split("phrase", " ", -1)
    phrases = frequent.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    longer = phrases.where(F.size("words") > 2)
    lengths = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    parts = longer.select("lang", "a", "words", lengths).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("first")
    )
    within = parts.groupBy("lang", _joined("words", F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("within"))
    whole = phrases.join(within, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < PART_PERCENT * F.col("a"))
    )

    cuts = whole.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        _joined("words", F.lit(1), F.col("cut")).alias("left"),
        _joined("words", F.col("cut") + 1, F.size("words")).alias("right"),
    )
    counted = cuts.join(frequent.toDF("lang", "left", "l"), ["lang", "left"]).join(frequent.toDF("lang", "right", "r"), ["lang", "right"])
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("1000000 * CAST(a AS DECIMAL(18, 0)) * a DIV (CAST(l AS DECIMAL(18, 0)) * r)")
    scored = (
        counted.withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for key in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(*best))
        scored = scored.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= reported)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out most in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
