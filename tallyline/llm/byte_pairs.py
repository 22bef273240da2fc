"""Byte-level BPE encoding and decoding with an Aho-Corasick automaton.

A byte string has exactly one BPE encoding, and a token sequence is that
encoding when every two neighbors are: merging their joined bytes gives the
same two tokens back. So a piece of text is covered from the left with the
longest vocabulary entry that fits its predecessor, stepping back to shorter
entries where nothing fits. A position given up once is never tried again,
which keeps the work linear. Which neighbors fit is remembered.

The automaton works on text; bytes are mapped to the Latin-1 character of the
same number.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's authors split text before merging; merges never cross pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters of \s in PIECES. A run of others with one space before it can be split on its own.
SPACE = "\t-\r \x85\xa0  -     　"
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
MEMO_ENTRIES = 300_000
NEVER = 1 << 60
VOCABULARY = "byte_bpe_50k.tiktoken"


class BytePairs:
    """A vocabulary of ``rank -> bytes`` that encodes and decodes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(PIECES)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.ends: dict[int, list[tuple[bytes, int]]] = {}
        self.begins: dict[int, list[tuple[bytes, int]]] = {}
        self.starts: dict[tuple[int, int], tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """Merge the lowest-ranked neighbors of ``data`` until ``until`` parts are left, or none merge."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that end (side 1) or start (side 0) a token while it is merged.

        Each comes with the rank at which it is merged into the next larger one.
        """
        edge, used_up = [], NEVER
        while True:
            edge.append((token, used_up))
            if len(token) == 1:
                return edge
            used_up = self.ranks[token]
            token = self.merge(token, 2)[side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens survive side by side when their joined bytes are encoded.

        They don't if, at some rank, the last part of one and the first part of
        the other merge before either is merged into its own token. At equal
        ranks the merge further left comes first. This needs ranks as training
        gives them: a token's rank is above those of its parts.
        """
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= MEMO_ENTRIES:
                self.fits.clear()
            if left not in self.ends:
                self.ends[left] = self._edge(self.tokens[left], 1)
            if right not in self.begins:
                self.begins[right] = self._edge(self.tokens[right], 0)
            rank_of = self.ranks.get
            known = self.fits[left, right] = not any(
                (rank := rank_of(a + b)) is not None and rank < a_used and rank <= b_used
                for a, a_used in self.ends[left] for b, b_used in self.begins[right])
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text = piece.decode("latin-1")
        greedy = [rank for _, (rank, _) in self.automaton.iter_long(text)]
        if all(map(self.compatible, greedy, greedy[1:])):
            return greedy
        entries: dict[int, tuple[int, int] | None] = {}
        for end, entry in self.automaton.iter(text):
            entries[end + 1 - entry[1]] = entry  # longer entries end later, so the longest stays
        found, at, size, fits = [], 0, len(piece), self.fits
        given_up, last = set(), None
        while at < size:
            entry = entries[at]
            while entry is not None:
                rank, length = entry
                if at + length not in given_up:
                    fit = last is None or fits.get((last, rank))
                    if fit or fit is None and self.compatible(last, rank):
                        break
                entry = self._shorter(entry)
            entries[at] = entry and self._shorter(entry)
            if entry is not None:
                found.append(entry)
                last = rank
                at += length
            else:
                given_up.add(at)
                at -= found.pop()[1]
                last = found[-1][0] if found else None
        return [rank for rank, _ in found]

    def _shorter(self, entry: tuple[int, int]) -> tuple[int, int] | None:
        """The longest vocabulary entry that starts the given one and is shorter."""
        if entry not in self.starts:
            token = self.tokens[entry[0]]
            self.starts[entry] = next(((self.ranks[token[:n]], n) for n in range(len(token) - 1, 0, -1)
                                       if token[:n] in self.ranks), None)
        return self.starts[entry]

    def _word(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.pieces.findall(word):
            ids.extend(self.encode_piece(piece.encode()))
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        words, known = WORDS.findall(text), self.words
        if len(known) >= MEMO_ENTRIES:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _ranks(data: bytes) -> dict[bytes, int]:
    rows = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in rows}


@lru_cache(maxsize=1)
def _vocabulary(data: bytes) -> BytePairs:
    return BytePairs(_ranks(data))


class Codec:
    """Column functions for one vocabulary file (lines of a base64 token and its rank).

    The file is read where the job is started and travels to the tasks with it.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            self.data = f.read()

    def encode(self, text: Column) -> Column:
        """Token ids of a text column; a null or empty text has none."""
        data = self.data

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _vocabulary(data)
            for texts in batches:
                found = [vocabulary.encode(t.as_py() or "") for t in texts]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of a column of id arrays; null counts as empty. An id outside the vocabulary is an error."""
        data = self.data

        @F.arrow_udf("binary")
        def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = {rank: token for token, rank in _ranks(data).items()}
            for rows in batches:
                ids, ends = rows.flatten().to_numpy(), np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
                yield pa.array([b"".join(map(tokens.__getitem__, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])],
                               pa.binary())

        return texts(ids)


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the bytes that the ids stand for.

    A null or empty text has an empty array and empty bytes. Every other row,
    repeated ones included, is encoded whole. Columns of these names are replaced.
    """
    codec = Codec(vocabulary_path)
    return (docs.withColumn("token_ids", codec.encode(F.col("text")))
            .withColumn("decoded", codec.decode(F.col("token_ids"))))


def token_digests(encoded: DataFrame, *columns: str) -> DataFrame:
    """Per encoded document the number of ids, digests of ids and decoded bytes, and ``columns`` as they are."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *columns)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; the vocabulary defaults to the one in TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return token_digests(encode_documents(docs, path))
