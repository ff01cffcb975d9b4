"""Passages that repeat themselves at once, such as a phrase said over and over.

A run is a stretch of words with period q: every word equals the one q places before.
Words are read as a stream.  Every completed block of 2, 4, 8, ... words becomes a
catcher, which waits for its own copy: when a word is appended, the words that end
with it are compared with the two blocks of each size that lie between two and four
block lengths back.  A match means that a square may be growing there; it is extended
both ways and squares of one period that meet are one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words a run must have at least.
SHORTEST_RUN = 12
# Periods that are compared word by word, without catchers.
SHORT_PERIODS = range(1, 9)
# Words that are searched at a time; a longer document is searched alone.
WORDS_AT_A_TIME = 1_000_000
# Comparisons held in memory at a time while matches are extended.
_COMPARISONS = 4_000_000

RUN = "start bigint, length bigint, period bigint"
DOCUMENT_RUNS = f"doc_id bigint, runs array<struct<{RUN}>>, collapsed string"


def _stretches(words: np.ndarray, period: int) -> np.ndarray:
    """First and last place of every stretch whose words equal those ``period`` before."""
    same = np.flatnonzero(words[period:] == words[:-period]) + period
    breaks = np.flatnonzero(np.diff(same) != 1)
    ends = np.concatenate([breaks, [len(same) - 1]]).astype(np.int64)
    starts = np.concatenate([[0], breaks + 1]).astype(np.int64)
    return np.stack([same[starts], same[ends]], axis=1) if len(same) else np.empty((0, 2), np.int64)


def _extension(words: np.ndarray, at: np.ndarray, periods: np.ndarray, step: int, most: int) -> np.ndarray:
    """From each place on, how many words in a row equal those a period before (at most ``most``)."""
    found = np.zeros(len(at), np.int64)
    rows = max(1, _COMPARISONS // most)
    ahead = np.arange(most) * step
    for i in range(0, len(at), rows):
        places = at[i : i + rows, None] + ahead
        earlier = places - periods[i : i + rows, None]
        inside = (earlier >= 0) & (places < len(words))
        same = inside & (words[np.where(inside, places, 0)] == words[np.where(inside, earlier, 0)])
        found[i : i + rows] = np.where(same.all(axis=1), most, same.argmin(axis=1))
    return found


def find_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST_RUN) -> list[tuple[int, int, int]]:
    """All runs as (start, end, smallest period), in order; ``end`` is exclusive.

    A run has at least ``shortest`` words and two periods, and no neighbouring word
    extends it.  ``longest`` is the number of words from which no run can be longer, such
    as the longest document of a stream; documents are kept apart by numbers that occur once.
    """
    periods: dict[tuple[int, int], int] = {}

    def report(first: int, last: int, period: int) -> None:
        start, end = int(first) - int(period), int(last) + 1
        if end - start >= max(shortest, 2 * period):
            # The same stretch has every multiple of its period too; the smallest comes first.
            periods.setdefault((start, end), int(period))

    for period in SHORT_PERIODS:
        if 2 * period <= longest and period < len(words):
            found = _stretches(words, period)
            for first, last in found[found[:, 1] - found[:, 0] + 1 >= max(shortest - period, period)]:
                report(first, last, period)

    # For each word, the furthest end of a run around it whose period is no longer than a block.
    reach = np.zeros(len(words), np.int64)
    entered = 0
    size = 1
    # Fingerprints of the ``size`` words that end at each place.
    prints = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    while True:
        joined = prints.copy()
        joined[size:] = (prints[size:] ^ (prints[size:] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + (
            prints[:-size] ^ (prints[:-size] >> np.uint64(29))
        )
        prints, size = joined, 2 * size
        if 2 * (2 * size + 1) > longest or 3 * size >= len(words):
            return sorted((start, end, period) for (start, end), period in periods.items())
        if size < 4:
            continue
        for start, end in [run for run, period in periods.items() if entered < period <= size]:
            np.maximum(reach[start:end], end, out=reach[start:end])
        entered = size
        whole = len(words) // size * size
        suffixes = prints[:whole].reshape(-1, size)
        catchers = suffixes[:, -1]
        ends, distances = [], []
        for back in (2, 3):
            row, place = np.nonzero(suffixes[back + 1 :] == catchers[: -(back + 1), None])
            ends.append((row + back + 1) * size + place)
            distances.append(place + 1 + back * size)
        if whole < len(words):
            # Words after the last completed block.
            place = np.arange(len(words) - whole)
            for back in (2, 3):
                block = whole // size - back - 1
                if block >= 0:
                    same = place[prints[whole:] == catchers[block]]
                    ends.append(whole + same)
                    distances.append(same + 1 + back * size)
        end, distance = np.concatenate(ends), np.concatenate(distances)
        # Inside a run of a short period, only multiples of that period match.
        fresh = reach[end - distance - size + 1] <= end
        end, distance = end[fresh], distance[fresh]
        if not len(end):
            continue
        order = np.lexsort((end, distance))
        end, distance = end[order], distance[order]
        new = np.concatenate([[True], (np.diff(distance) != 0) | (np.diff(end) != size)])
        first = end[new] - size + 1
        last = end[np.concatenate([new[1:], [True]])]
        period = distance[new]
        first -= _extension(words, first - 1, period, -1, size)
        last += _extension(words, last + 1, period, 1, size)
        long = last - first + 1 >= period
        for a, z, p in zip(first[long], last[long], period[long]):
            if np.array_equal(words[a : z + 1], words[a - p : z + 1 - p]):
                report(a, z, p)


def _search(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[str]]:
    """Runs and collapsed text of each document, given as its words."""
    numbers: dict[bytes, int] = {}
    stream: list[int] = []
    offsets = [0]
    for place, words in enumerate(texts):
        stream.extend([numbers.setdefault(w, len(numbers)) for w in words])
        # A number of its own ends each document.
        stream.append(-place - 1)
        offsets.append(len(stream))
    found = find_runs(np.array(stream, np.int64), max(map(len, texts), default=0))
    change = np.zeros(len(stream) + 1, np.int64)
    runs: list[list[dict]] = [[] for _ in texts]
    if found:
        starts, ends, periods = np.array(found, np.int64).T
        np.add.at(change, starts + periods, 1)
        np.add.at(change, ends, -1)
        for doc, (start, end, period) in zip(np.searchsorted(offsets, starts, "right") - 1, found):
            runs[doc].append({"start": start - offsets[doc], "length": end - start, "period": period})
    kept = np.cumsum(change) == 0
    collapsed = [
        b" ".join(compress(words, kept[offsets[doc] : offsets[doc + 1]]) if runs[doc] else words).decode()
        for doc, words in enumerate(texts)
    ]
    return runs, collapsed


def document_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``documents``.

    Words are what stands between ASCII white space.  ``runs`` holds start (counted in
    words from 0), length and smallest period of each run of at least 12 words and two
    periods, by start and then period.  ``collapsed`` is the text, with one space between
    words, that keeps only the first period of every run.  A null or empty text has no runs
    and an empty ``collapsed``.  Only ``doc_id`` and ``text`` are read; repeated rows each
    give a row.  Texts are searched whole, whatever their length.
    """
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
            ("collapsed", pa.string()),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, gathered, size = 0, [], 0
            texts = batch.column(1).cast(pa.binary())
            for place in range(len(texts)):
                gathered.append((texts[place].as_py() or b"").split())
                size += len(gathered[-1])
                if size >= WORDS_AT_A_TIME or place == len(texts) - 1:
                    columns = [batch.column(0)[first : place + 1], *_search(gathered)]
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
                    first, gathered, size = place + 1, [], 0

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, DOCUMENT_RUNS)
