"""Tokenised documents in binary shards from which single documents can be read.

A shard is a sequence of independent zstandard frames, one per document in
ascending ``doc_id`` order.  A frame holds the document's token ids as
little-endian unsigned 32-bit integers.  Two skippable frames end the file: the
documents' ids and lengths, and the seek table of the zstandard seekable format
(compressed size, plain size and checksum of every frame).  Any zstandard decoder
can read a shard from front to back; a reader that wants some documents reads
the tables and decompresses only their frames.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellhour.llm.staging import read_table, staged
from cellhour.settings import fresh_folder

END_ID = 2
COMPRESSION_LEVEL = 3
# Words whose ids a worker process keeps at hand; past this many it forgets the later half.
CACHED_WORDS = 1_000_000
# Texts that are tokenised together.
GROUPED_TEXTS = 1_000

# Numbers of the zstandard seekable format, and a free skippable-frame number.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_FRAME = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "<i8")])

MANIFEST = "shard int, path string, documents bigint, tokens bigint"
DOCUMENT_TOKENS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


# Western European letters, then signs: two pieces at most, which the model takes as they are.
_LETTERS_AND_SIGNS = re.compile(r"([A-Za-zªµºÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

# Marks that join the letter before, and names of special tokens: here the tokenizer tells A from a.
_CASE_COUNTS = r"\p{M}|<\|"


class WordTokenizer:
    """Token ids of texts, with repeated words looked up instead of tokenised again.

    For byte-level tokenizers that drop white space, ignore the case of A-Z and keep a
    run of letters together: a text's ids are then the ids of its lower-cased words in
    a row.  Arrow splits the texts, finds their distinct words and lays the ids of all
    words end to end; only words not met before reach the tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # How the model spells the UTF-8 bytes of letters beyond ASCII.
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {code: spelling.pre_tokenize_str(chr(code))[0][0] for code in range(0xAA, 0x100)}
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; a null text has none."""
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.match_substring_regex(texts, _CASE_COUNTS), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        ids = pa.array(map(self._known.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        if not len(ids):
            return iter([b""] * len(texts))
        data = memoryview(ids.buffers()[2] or b"")
        word_ends = np.frombuffer(ids.buffers()[1], dtype=np.int64, count=len(ids) + 1)
        ends = word_ends[np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())]].tolist()
        return (bytes(data[start:end]) for start, end in zip(ends, ends[1:]))

    def _learn(self, words: list[str]) -> None:
        new = set(words).difference(self._known)
        if len(self._known) + len(new) > CACHED_WORDS:
            # Words met first tend to be the frequent ones.
            self._known = dict(islice(self._known.items(), CACHED_WORDS // 2))
            new = set(words).difference(self._known)
        other = []
        for word in new:
            if pieces := _LETTERS_AND_SIGNS.fullmatch(word):
                letters, signs = pieces.groups()
                tokens = self._model.tokenize(letters.lower() if letters.isascii() else letters.lower().translate(self._bytes))
                if signs:
                    tokens += self._model.tokenize(signs)
                self._known[word] = _packed([t.id for t in tokens])
            else:
                other.append(word)
        encoded = self._tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self._known.update((word, _packed(e.ids)) for word, e in zip(other, encoded))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, kept from one task to the next."""
    return WordTokenizer(path)


class ShardWriter:
    """Writes one shard, a document at a time."""

    def __init__(self, stream):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, write_content_size=True)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compressor.compress(ids)
        self._stream.write(frame)
        self._frames.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._documents.append((doc_id or 0, doc_id is not None))
        self.tokens += len(ids) // 4

    def close(self) -> None:
        documents = np.array(self._documents, dtype=_DOCUMENT).tobytes()
        self._stream.write(struct.pack("<II", _DOCUMENTS_MAGIC, len(documents)) + documents)
        entries = np.array([*self._frames, (8 + len(documents), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], dtype=_FRAME)
        footer = struct.pack("<IBI", len(entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._stream.write(struct.pack("<II", _SEEK_TABLE_MAGIC, entries.nbytes + len(footer)) + entries.tobytes() + footer)


class ShardReader:
    """Reads chosen documents of one shard; every frame read is held against its checksum."""

    def __init__(self, stream, size: int):
        self._stream = stream
        stream.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != _SEEKABLE_MAGIC or not flags & _CHECKSUM_FLAG:
            raise ValueError("not a token shard: its seek table is missing")
        stream.seek(size - 9 - count * _FRAME.itemsize)
        entries = np.frombuffer(stream.read(count * _FRAME.itemsize), dtype=_FRAME)
        self._offsets = np.r_[0, np.cumsum(entries["packed"], dtype=np.int64)]
        self._frames = entries[:-1]
        stream.seek(int(self._offsets[-2]) + 8)
        self._documents = np.frombuffer(stream.read(int(entries["packed"][-1]) - 8), dtype=_DOCUMENT)
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._frames)

    def doc_id(self, position: int) -> int | None:
        row = self._documents[position]
        return int(row["doc_id"]) if row["known"] else None

    def positions(self, doc_id: int) -> np.ndarray:
        """Places of a document's rows in the shard."""
        return np.flatnonzero((self._documents["doc_id"] == doc_id) & (self._documents["known"] == 1))

    def ids(self, position: int) -> bytes:
        """The token ids of the document at one place, as stored."""
        self._stream.seek(int(self._offsets[position]))
        frame = self._frames[position]
        plain = self._decompressor.decompress(self._stream.read(int(frame["packed"])))
        if len(plain) != frame["plain"] or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != frame["checksum"]:
            raise ValueError(f"frame {position} does not match its checksum")
        return plain


def open_file(path: str, mode: str = "rb"):
    """A file of any store that Arrow reaches, by URI or plain path; reading also gives its size."""
    store, inner = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)
    if mode == "rb":
        return store.open_input_file(inner), store.get_file_info(inner).size
    store.create_dir(os.path.dirname(inner), recursive=True)
    return store.open_output_stream(inner, compression=None)


def write_shards(
    documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID, order: list[Column] | None = None
) -> DataFrame:
    """Write the token shards of all documents and return their manifest.

    Rows are ordered by ``order`` over all shards, or else by ``doc_id`` (nulls first; equal
    ids by text).  A null text is empty; every document ends with ``end_id``.  A retried
    task writes a file of a new name, and the manifest lists only the files of
    the attempts that counted.  An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = struct.pack("<I", end_id)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.zst"
        stream = writer = None
        count = 0
        for batch in batches:
            if writer is None and batch.num_rows:
                stream = open_file(path, "wb")
                writer = ShardWriter(stream)
            for first in range(0, batch.num_rows, GROUPED_TEXTS):
                group = batch.slice(first, GROUPED_TEXTS)
                for doc_id, ids in zip(group.column(0).to_pylist(), tokenizer.encode(group.column(1))):
                    writer.add(doc_id, ids + end)
            count += batch.num_rows
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.record_batch(
                [pa.array([shard], pa.int32()), pa.array([path]), pa.array([count]), pa.array([writer.tokens])],
                ["shard", "path", "documents", "tokens"],
            )

    columns = [F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")]
    if order is None:
        ordered = documents.select(*columns).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    else:
        ordered = documents.select(*columns, F.struct(*order).alias("place")).orderBy("place").select("doc_id", "text")
    return staged(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_shards(manifest: DataFrame) -> DataFrame:
    """Per document what the shards hold: where its ids start, how many, and their CRC-32.

    ``start`` counts the ids of all documents before it over all shards.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                stream, size = open_file(shard["path"])
                reader, start = ShardReader(stream, size), shard["start"]
                rows = []
                for position in range(len(reader)):
                    ids = reader.ids(position)
                    rows.append((reader.doc_id(position), start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                stream.close()
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per shard, so a single window over them stays small at any size.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    shards = max(1, manifest.count())
    return placed.repartition(shards).mapInArrow(read, DOCUMENT_TOKENS)


def tokenized_documents(
    spark: SparkSession, documents: DataFrame, tokenizer_path: str, order: list[Column] | None = None
) -> DataFrame:
    """Write token shards of ``documents`` to the work folder and describe them from the files."""
    return read_shards(write_shards(documents, tokenizer_path, fresh_folder(spark, "token-shards"), order=order))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document into shards and read back each one's position, length and CRC-32."""
    return tokenized_documents(spark, read_table(spark, data_dir, "documents"), default_tokenizer())
