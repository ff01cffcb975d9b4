"""Toxic documents, found also where the words are disguised.

Disguised words (digits and signs for letters, letters spaced out or repeated)
pass a noisy channel backwards: every sign has the letters it may stand for, and
the Viterbi algorithm picks the reading that a character model of all documents
finds likeliest.  The restored words are then scored by how often labelled toxic
documents hold them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.llm.staging import hash_share, read_table

# Labelled documents the word evidence is learned from, on average.
TRAINING_DOCUMENTS = 20_000
# Score from which a document counts as toxic.
THRESHOLD = 0.3
# Standard errors by which a word's share of toxic documents is lowered.
CAUTION = 4.0
# Beginnings of a word that carry evidence, so that inflected forms share it.
STEM_LETTERS = range(4, 13)
# Words whose evidence a worker process keeps at hand; past this many it starts afresh.
CACHED_WORDS = 200_000

SCORES = "doc_id bigint, score double"

# Letters a sign may stand for in disguised words; an asterisk stands for any.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "abcdefghijklmnopqrstuvwxyz",
}
# Signs put between the letters of a word.
SEPARATORS = " .-_"

_SUBSTITUTE_COST = 0.5
_REPEAT_COST = 1.0
_KEPT_SPACE_COST = 3.0
_LETTERS = 27  # a to z, and one for everything else
_SPACED_OUT = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
_LONG_RUN = re.compile(r"([^\W\d_])\1\1")
_DISGUISED = re.compile(r"(?=.*[a-z])(?:[a-z]|[0-9@$!|+*.\-_])+\Z", re.DOTALL)

_CODES = np.zeros(256, dtype=np.int32)
_CODES[ord("a") : ord("z") + 1] = range(1, _LETTERS)
_CODES[ord("A") : ord("Z") + 1] = range(1, _LETTERS)


def letter_counts(documents: DataFrame) -> np.ndarray:
    """How often every three letters follow each other in all texts.

    The table has 27 letters (a to z and one for anything else) in each of its
    three directions, whatever the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS**3, dtype=np.int64)
        for batch in batches:
            # Texts one after another, parted by a sign that is no letter.
            joined = b"  ".join(text for text in batch.column(0).cast(pa.binary()).to_pylist() if text)
            signs = np.frombuffer(joined, dtype=np.uint8)
            for start in range(0, len(signs), 1 << 20):
                codes = _CODES[signs[start : start + (1 << 20) + 2]]
                total += np.bincount((codes[:-2] * _LETTERS + codes[1:-1]) * _LETTERS + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["letters", "n"])

    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "letters bigint, n bigint")
    table = np.zeros(_LETTERS**3, dtype=np.int64)
    for row in counted.groupBy("letters").agg(F.sum("n").alias("n")).collect():
        table[row["letters"]] = row["n"]
    return table.reshape(_LETTERS, _LETTERS, _LETTERS)


class Restorer:
    """Reads disguised words by the letter counts of ordinary text."""

    def __init__(self, counts: np.ndarray):
        smooth = counts + 0.5
        self._cost = -np.log(smooth / smooth.sum(axis=2, keepdims=True))

    def word(self, word: str) -> str:
        """A lower-case word without disguise; ordinary words come back unchanged."""
        plain = word.strip(".,;:?!\"'()[]-_*$%&#")
        if plain.isalpha() and not _LONG_RUN.search(plain):
            return plain
        core = word.strip(".,;:?\"'()[]-_%&#")
        core = core if _DISGUISED.match(core) else plain
        if _DISGUISED.match(core) or _LONG_RUN.search(core):
            return self.read(core)
        return plain

    def spaced(self, text: str) -> list[str]:
        """Words hidden in runs of single signs, such as ``b a d``."""
        return [w for run in _SPACED_OUT.findall(text) for w in self.read(run).split() if len(w) > 2]

    def read(self, signs: str) -> str:
        """The likeliest letters behind the signs, by the Viterbi algorithm.

        A state is the last two letters; each keeps its cheapest path only.
        """
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for sign, run in groupby(signs):
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            options = _options(sign, sum(1 for _ in run))
            for (a, b), (cost, path) in best.items():
                for letters, price in options:
                    c, d, total, way = a, b, cost + price, path
                    for letter in letters:
                        code = _code(letter)
                        total += self._cost[c, d, code]
                        c, d, way = d, code, (letter, way)
                    if (c, d) not in reached or total < reached[c, d][0]:
                        reached[c, d] = (total, way)
            best = reached
        _, path = min((cost + self._cost[a, b, 0], way or ()) for (a, b), (cost, way) in best.items())
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0


@lru_cache(maxsize=4096)
def _options(sign: str, count: int) -> list[tuple[str, float]]:
    """What a run of one sign may stand for, with the cost of each reading."""
    if sign in SEPARATORS:
        return [("", 0.0), (" ", _KEPT_SPACE_COST)]
    single = [(sign, 0.0)] if sign not in READINGS else [(letter, _SUBSTITUTE_COST) for letter in READINGS[sign]]
    if count == 1:
        return single
    doubled = 0.0 if count == 2 else _REPEAT_COST
    return [(letter, cost + _REPEAT_COST) for letter, cost in single] + [(2 * letter, 2 * cost + doubled) for letter, cost in single]


def restored_words(text: str | None, restorer: Restorer) -> set[str]:
    """Distinct lower-case words of a whole text with disguises removed."""
    lower = (text or "").lower()
    return {restorer.word(w) for w in set(lower.split())} | set(restorer.spaced(lower))


def _stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LETTERS if n < len(word)] + [word + " "]


def word_evidence(labelled: DataFrame, restorer: Restorer) -> dict[str, float]:
    """For stems and words, a cautious share of the documents holding them that are toxic.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1; other rows teach nothing).
    The share is the lower end of its Wilson interval, so a few chance
    meetings do not make a word suspect.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                stems = {s for w in restored_words(text, restorer) for s in _stems(w)}
                seen.update(stems)
                if label:
                    toxic.update(stems)
        yield pa.record_batch(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()), pa.array([toxic[s] for s in seen], pa.int64())],
            ["stem", "n", "toxic"],
        )

    usable = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("text", F.col("toxic").cast("int"))
    counted = usable.mapInArrow(count, "stem string, n bigint, toxic bigint").groupBy("stem").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    share, z2 = F.col("toxic") / F.col("n"), CAUTION**2
    spread = CAUTION * F.sqrt(share * (1 - share) / F.col("n") + z2 / (4 * F.col("n") * F.col("n")))
    lowest = (share + z2 / (2 * F.col("n")) - spread) / (1 + z2 / F.col("n"))
    return {r["stem"]: r["lowest"] for r in counted.select("stem", lowest.alias("lowest")).where("lowest > 0.15").collect()}


class Scorer:
    """Scores texts by their strongest evidence, and remembers words it has met."""

    def __init__(self, counts: np.ndarray, evidence: dict[str, float]):
        self._restorer = Restorer(counts)
        self._evidence = evidence
        # Most words begin like no suspect one, which is quick to see.
        self._beginnings = {stem[: STEM_LETTERS[0]] for stem in evidence}
        self._known: dict[str, float] = {}

    def _strength(self, word: str) -> float:
        if (word + " ")[: STEM_LETTERS[0]] not in self._beginnings:
            return 0.0
        return max((self._evidence.get(s, 0.0) for s in _stems(word)), default=0.0)

    def score(self, text: str | None) -> float:
        lower = (text or "").lower()
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        best, known = 0.0, self._known
        for word in set(lower.split()):
            strength = known.get(word)
            if strength is None:
                strength = known[word] = self._strength(self._restorer.word(word))
            best = max(best, strength)
        return max([best, *map(self._strength, self._restorer.spaced(lower))])


@dataclass(frozen=True)
class ToxicityModel:
    """Letter counts of ordinary text and the evidence of words, both small."""

    counts: np.ndarray
    evidence: dict[str, float]

    def scores(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) for every row.

        Only ``doc_id`` and ``text`` are read.  The score is the strongest evidence of
        any word; a text that is null, empty or free of suspect words gets 0.
        """

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(self.counts, self.evidence)
            for batch in batches:
                scores = [scorer.score(text.as_py()) for text in batch.column(1)]
                yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

        rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        return rows.mapInArrow(score, SCORES)

    def without_toxic(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """The documents that score below the threshold, all their columns unchanged."""

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(self.counts, self.evidence)
            for batch in batches:
                yield batch.filter(pa.array([scorer.score(text.as_py()) < threshold for text in batch.column("text")], pa.bool_()))

        return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _smallest_shingle() -> Column:
    """Smallest hash of three ``words`` in a row: the same for copies and most near copies."""
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    return F.array_min(hashes)


def fit_toxicity(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out quarter.

    The letter counts cover all texts.  The word evidence comes from about
    ``training_documents`` labelled rows, chosen by a hash of the id.  Of near copies
    among them one is used, since a text that comes a thousand times would make all its
    words suspect.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, training_documents / max(1, known.count()))
    # About training_documents rows of two numbers each.
    sample = F.broadcast(known.where(hash_share(F.col("doc_id"), share)))
    counts = letter_counts(documents)
    known_texts = documents.select("doc_id", "text").join(sample, "doc_id").withColumn("words", F.split(F.lower("text"), r"\s+"))
    first = F.min_by(F.struct("text", "toxic"), "doc_id").alias("first")
    evidence = word_evidence(known_texts.groupBy(_smallest_shingle()).agg(first).select("first.*"), Restorer(counts))
    return ToxicityModel(counts, evidence)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    documents = read_table(spark, data_dir, "documents")
    scores = fit_toxicity(documents, read_table(spark, data_dir, "labels")).scores(documents)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
