"""Token-id files made of independent zstandard frames, one per document.

A file holds, in this order:

* for each document one zstandard frame: its ids as little-endian unsigned
  32-bit integers, the end id last, with zstandard's own content checksum;
* a skippable frame (magic 0x184D2A50) with the documents' ids as
  little-endian signed 64-bit integers, -2**63 for a null id;
* the seek table of the public zstandard seekable format: a skippable frame
  (magic 0x184D2A5E) with each frame's compressed size, decompressed size and
  checksum (the low 32 bits of XXH64 over the decompressed bytes), the number of
  frames, a descriptor byte (0x80: with checksums) and the magic 0x8F92EAB1.

A reader fetches the seek table from the end of the file and then only the
frames it wants. Plain zstandard tools can decompress the file as a whole.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.session import fresh_path

END_ID = 1
MEMO_ENTRIES = 800_000
LEARNED_TOGETHER = 200
NULL_ID = -1 << 63
VOCABULARY = "word_bpe_49k.json"
MARK = "\x01"

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HEADER, ENTRY, FOOTER = struct.Struct("<II"), np.dtype("<u4, <u4, <u4"), struct.Struct("<IBI")

MANIFEST_SCHEMA = "part int, path string, n_docs bigint, n_tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"


class WordTokenizer:
    """A lower-casing tokenizer that never merges across white space, with a memory of words seen.

    The library tokenizes each word once; the ids of a text are those of its
    words in order. Only ASCII white space separates words here, the rest is
    left to the library. Most new words are known ones with a capital, a full
    stop or a comma, so these are taken apart first: a mark after a letter or a
    digit is always a token of its own.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        mark = self._ids([MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        self.words: dict[bytes, bytes] = {b"": b""}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize new words, many in one text with a mark between them to find their ends."""
        odd = [w for w in words if self.mark is None or MARK.encode() in w]
        self.words.update((w, np.array(ids, "<u4").tobytes())
                          for w, ids in zip(odd, self._ids([w.decode("utf-8", "replace") for w in odd])))
        plain = sorted(set(words).difference(odd)) if odd else words
        groups = [plain[at:at + LEARNED_TOGETHER] for at in range(0, len(plain), LEARNED_TOGETHER)]
        texts = [f" {MARK} ".join(w.decode("utf-8", "replace") for w in group) for group in groups]
        for group, found in zip(groups, self._ids(texts)):
            ids = np.array(found, "<u4")
            ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            data = ids.tobytes()
            self.words.update(zip(group, (data[4 * a:4 * b] for a, b in zip([0, *(e + 1 for e in ends)], ends))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) >= MEMO_ENTRIES:
            self.words = {b"": b""}
        split = [t.split() for t in texts]
        new = {}
        for word in set(chain.from_iterable(split)).difference(self.words):
            core = word.rstrip(b".,")
            if not core[-1:].isalnum():
                core = word
            new[word] = core.lower() if core.isascii() else core, word[len(core):]
        parts = set(chain.from_iterable(new.values())).difference(self.words)
        if parts:
            self._learn(list(parts))
        self.words.update((word, self.words[core] + self.words[end]) for word, (core, end) in new.items())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    # Each core has a task of its own; further threads of the library would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


class FrameWriter:
    """Appends documents to an open binary file and ends it with the tables."""

    def __init__(self, out) -> None:
        self.out, self.doc_ids, self.entries, self.n_tokens = out, [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.n_tokens += len(ids) // 4

    def finish(self) -> None:
        ids, table = np.array(self.doc_ids, "<i8").tobytes(), np.array(self.entries, ENTRY).tobytes()
        self.out.write(HEADER.pack(IDS_MAGIC, len(ids)) + ids)
        self.out.write(HEADER.pack(TABLE_MAGIC, len(table) + FOOTER.size) + table)
        self.out.write(FOOTER.pack(len(self.entries), 0x80, FOOTER_MAGIC))


class FrameReader:
    """Random access to the documents of one open, seekable file."""

    def __init__(self, source, size: int) -> None:
        self.source = source
        source.seek(size - FOOTER.size)
        count, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != FOOTER_MAGIC:
            raise ValueError("the file does not end in a seek table")
        table_at = size - FOOTER.size - count * ENTRY.itemsize
        ids_at = table_at - HEADER.size - 8 * count
        source.seek(ids_at)
        self.doc_ids = np.frombuffer(source.read(8 * count), "<i8")
        source.seek(table_at)
        table = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self.compressed, self.sizes, self.checks = (table[f"f{i}"].astype(np.int64) for i in range(3))
        self.offsets = np.concatenate([[0], np.cumsum(self.compressed)])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes // 4)])

    def document(self, place: int) -> bytes:
        """The ids of the document at ``place`` in the file, checked against its checksum."""
        self.source.seek(int(self.offsets[place]))
        frame = self.source.read(int(self.compressed[place]))
        ids = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(self.sizes[place]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.checks[place]:
            raise ValueError(f"document {place} of the file is damaged")
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` in ascending doc_id order; return the manifest ``part, path, n_docs, n_tokens``.

    Each task writes one file, named anew on every attempt. The manifest, kept
    in ``folder/manifest``, lists the files of the attempts that counted, so a
    task that is lost or repeated leaves nothing that is read. Null ids come
    first; rows with equal ids stay next to each other in no set order. A null
    or empty text is a document of the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(definition), TaskContext.get().partitionId()
        store, root = _store(folder)
        name, writer = f"part-{part:05d}-{uuid.uuid4().hex}.zst", None
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer = FrameWriter(out)
            for batch in batches:
                for at in range(0, len(batch), 500):
                    rows = batch.slice(at, 500)
                    texts = [t or b"" for t in rows["text"].to_pylist()]
                    for doc_id, ids in zip(rows["doc_id"].to_pylist(), tokenizer.encode(texts)):
                        writer.add(doc_id, ids + end)
            writer.finish()
        yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name}", "n_docs": len(writer.doc_ids),
                                           "n_tokens": writer.n_tokens}], schema=MANIFEST_ARROW)

    spark = docs.sparkSession
    _make_folder(folder)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


MANIFEST_ARROW = pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()),
                            ("n_tokens", pa.int64())])


def store_uri(path: str) -> str:
    """``path`` with the scheme that pyarrow knows for a store that Spark calls ``s3a`` or ``s3n``."""
    return re.sub(r"^s3[an]://", "s3://", path)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_uri(path))


def _make_folder(folder: str) -> None:
    store, root = _store(folder)
    store.create_dir(root, recursive=True)


def read_token_files(manifest: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of all documents, or of those in ``doc_ids``, from the files.

    ``start`` is the number of ids of all documents before it. The sizes of the
    files, one row each, are summed up where the job is started.
    """
    spark = manifest.sparkSession
    files = manifest.orderBy("part").collect()
    starts = accumulate((f["n_tokens"] for f in files), initial=0)
    places = spark.createDataFrame([(f["path"], s) for f, s in zip(files, starts)], "path string, start bigint")
    wanted = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            store, path = _store(row["path"])
            with store.open_input_file(path) as source:
                reader = FrameReader(source, source.size())
                chosen = range(len(reader.doc_ids)) if wanted is None else np.flatnonzero(
                    np.isin(reader.doc_ids, wanted)).tolist()
                for at in range(0, len(chosen), 500):
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": None if reader.doc_ids[i] == NULL_ID else int(reader.doc_ids[i]),
                          "start": row["start"] + int(reader.starts[i]), "ids": reader.document(i)}
                         for i in chosen[at:at + 500]], schema=DOCUMENT_ARROW)

    return places.repartition(max(1, len(files))).mapInArrow(read, DOCUMENT_SCHEMA)


DOCUMENT_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def token_file_round_trip(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document as token ids, read the files back, and describe each document's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    documents = read_token_files(write_token_files(docs, fresh_path(spark, "token-files"), path))
    return documents.select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
