"""Language identification by compression with per-language dictionaries.

A text compresses best with a dictionary of its own language.  Each language gets
a raw-content zstandard dictionary of sample text; a text is encoded with each of
them and the smallest result names the language.  A language with little sample
text is compared with equally short pieces of the other dictionaries.  If the two
smallest results are nearly the same size the answer is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.llm.staging import hash_share, read_table

UNDETERMINED = "und"
# Bytes of sample text in each language's dictionary.
DICTIONARY_BYTES = 16 * 1024
# Documents per language that are fetched to fill a dictionary, on average.
SAMPLE_DOCUMENTS = 60
# Most times as many documents as before that are fetched when a sample is too short.
MOST_GROWTH = 16
# Pieces of a longer dictionary that a shorter one must beat.
PIECES = 4
# Least share of the text's compressed size by which the best language must lead.
LEAST_MARGIN = 0.02
COMPRESSION_LEVEL = 6
# All that is neither a letter nor a mark on one, such as a vowel sign.
_OTHER_SIGNS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")

PREDICTION = "doc_id bigint, lang_pred string, score double, accepted boolean"


def language_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Sample text of each language, ``size`` bytes or all that its documents give.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null in any of
    them teach nothing.  About ``documents`` texts per language are chosen by a
    hash of the id, and more where those are too short, so the sample is the same in
    every run and its size does not depend on the table's.
    """
    known = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    # One row per language.
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    wanted = {lang: float(documents) for lang in counts}
    samples: dict[str, bytes] = {}
    while wanted:
        # Each text gives at most a fair part, so that one long text cannot fill the dictionary.
        shares = [(lang, min(1.0, n / counts[lang]), 4 * size // min(documents, counts[lang])) for lang, n in wanted.items()]
        drawn = F.broadcast(labelled.sparkSession.createDataFrame(shares, "lang string, share double, part int"))
        chosen = known.join(drawn, "lang").where(hash_share(F.col("doc_id"), F.col("share")))
        part = F.substring(F.col("text"), F.lit(1), F.col("part"))
        rows = chosen.select("lang", "doc_id", part.alias("text")).where(F.col("text").rlike(r"\p{L}")).collect()
        texts: dict[str, list[bytes]] = {lang: [] for lang in wanted}
        for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"])):
            texts[row["lang"]].append(_plain(row["text"]) + b"\n")
        found = {lang: b"".join(parts) for lang, parts in texts.items()}
        samples |= {lang: text[:size] for lang, text in found.items() if text}
        wanted = {
            lang: n * min(MOST_GROWTH, 2 * size / max(1, len(found[lang])))
            for lang, n in wanted.items() if len(found[lang]) < size and n < counts[lang]
        }
    return samples


def _plain(text: str) -> bytes:
    """Lower-case letters with single spaces between words; other signs say little about a language."""
    return _OTHER_SIGNS.sub(" ", text.lower()).strip().encode()


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, level=COMPRESSION_LEVEL, write_content_size=False, write_dict_id=False)


class DictionaryClassifier:
    """Holds one compressor per language, and those of pieces where lengths differ."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self._samples = [samples[lang] for lang in self.languages]
        self._compressors = [_compressor(s) for s in self._samples]
        longest = max(map(len, self._samples), default=0)
        self._full = [i for i, s in enumerate(self._samples) if len(s) == longest]
        # From long to short.
        self._short = sorted((i for i, s in enumerate(self._samples) if len(s) < longest), key=lambda i: -len(self._samples[i]))
        self._pieces: dict[tuple[int, int], list[zstandard.ZstdCompressor]] = {}

    def _cut(self, language: int, length: int) -> list[zstandard.ZstdCompressor]:
        """Compressors with pieces of a language's sample, spread over it."""
        if (language, length) not in self._pieces:
            room = len(self._samples[language]) - length
            starts = sorted({room * i // (PIECES - 1) for i in range(PIECES)})
            self._pieces[language, length] = [_compressor(self._samples[language][at : at + length]) for at in starts]
        return self._pieces[language, length]

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1 and whether the lead is wide enough."""
        plain = _plain(text or "")
        if not self.languages or not _LETTER.search(text or ""):
            return UNDETERMINED, 0.0, False
        sizes = np.full(len(self.languages), np.inf)
        for i in self._full:
            sizes[i] = len(self._compressors[i].compress(plain))
        for i in self._short:
            # A longer dictionary compresses better in any language, so the best so far is cut
            # to this one's length; the ratio of the two results carries over to its full size.
            best = int(np.argmin(sizes))
            own = len(self._compressors[i].compress(plain))
            sizes[i] = sizes[best] * own / min(len(c.compress(plain)) for c in self._cut(best, len(self._samples[i])))
        # Equal results say nothing for the language with less text.
        order = np.lexsort((-np.array([len(s) for s in self._samples]), sizes))
        best = sizes[order[0]]
        margin = (sizes[order[1]] - best) / sizes[order[1]] if len(sizes) > 1 else 1.0
        return self.languages[order[0]], float(1 / np.exp((best - sizes) * 8 / best).sum()), bool(margin >= LEAST_MARGIN)


def identify_languages(documents: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``documents``.

    Only ``doc_id`` and ``text`` are read.  ``lang_pred`` is ``und`` with score 0
    for a text that is null or has no letter, or when there is no sample at all.
    ``accepted`` is false where the lead over the second language is narrow;
    ``lang_pred`` then still gives the best guess.  Ties go to the language with more
    sample text, then to the first in code-point order.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = DictionaryClassifier(samples)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch.column(1)]
            languages, scores, accepted = ([f[i] for f in found] for i in range(3))
            yield pa.record_batch(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, PREDICTION)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, chosen by id, teaches nothing."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    samples = language_samples(documents.where(~held_out))
    found = identify_languages(documents, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
