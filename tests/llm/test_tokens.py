"""Token encoders and files against the public tokenizer libraries."""

import io
import os
import random
import tempfile

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tallyline.llm import byte_pairs, token_files

ALPHABET = "ab \n\t\x1c\x85 　'stredlvéñß漢字🙂0٣ ̈,.Σς\x01"


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def _texts(seed, count=3000):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(16))) for _ in range(count)]


def test_byte_pairs_equal_the_library(folder):
    with open(os.path.join(folder, byte_pairs.VOCABULARY), "rb") as f:
        ours = byte_pairs._vocabulary(f.read())
    theirs = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ours.ranks, special_tokens={})
    for text in _texts(1) + ["the unbelievablenesses of antidisestablishmentarianism " * 50, "a" * 3000]:
        ids = ours.encode(text).tolist()
        assert ids == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_encoded_columns(spark, folder):
    docs = spark.createDataFrame([(1, "Hello there"), (2, None), (3, ""), (1, "Hello there")], "doc_id bigint, text string")
    found = byte_pairs.encode_documents(docs, os.path.join(folder, byte_pairs.VOCABULARY)).collect()
    assert [bytes(r["decoded"]) for r in found] == [b"Hello there", b"", b"", b"Hello there"]
    assert [len(r["token_ids"]) for r in found] == [2, 0, 0, 2]


def test_word_tokenizer_equals_the_library(folder):
    path = os.path.join(folder, token_files.VOCABULARY)
    with open(path, encoding="utf-8") as f:
        ours = token_files.WordTokenizer(f.read())
    theirs, texts = Tokenizer.from_file(path), _texts(2)
    theirs.encode_special_tokens = True
    want = [np.array(theirs.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert ours.encode([t.encode() for t in texts]) == want


def test_stores_are_named_as_the_file_library_does():
    assert token_files.store_uri("s3a://bucket/a s3a://b") == "s3://bucket/a s3a://b"
    assert token_files.store_uri("/tmp/x") == "/tmp/x" and token_files.store_uri("hdfs://h/x") == "hdfs://h/x"


def test_files_give_back_documents_in_order(spark, folder):
    docs = spark.createDataFrame([(5, "five words are in here"), (2, "two"), (9, None), (None, "no id"), (7, "")],
                                 "doc_id bigint, text string")
    out = tempfile.mkdtemp(prefix="token-files-") + "/files"
    manifest = token_files.write_token_files(docs, out, os.path.join(folder, token_files.VOCABULARY))
    found = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 2, 5, 7, 9]
    sizes = [len(r["ids"]) // 4 for r in found]
    assert [r["start"] for r in found] == [sum(sizes[:i]) for i in range(5)]
    assert sizes[3:] == [1, 1] and all(bytes(r["ids"])[-4:] == b"\x01\0\0\0" for r in found)
    assert [r["doc_id"] for r in token_files.read_token_files(manifest, [7]).collect()] == [7]


def test_damage_is_noticed():
    out = io.BytesIO()
    writer = token_files.FrameWriter(out)
    for i in range(3):
        writer.add(i, bytes([i]) * 400)
    writer.finish()
    data = bytearray(out.getvalue())
    reader = token_files.FrameReader(io.BytesIO(bytes(data)), len(data))
    assert reader.document(1) == b"\1" * 400
    data[int(reader.offsets[1]) + 12] ^= 255  # corrupted on purpose
    with pytest.raises(Exception):
        token_files.FrameReader(io.BytesIO(bytes(data)), len(data)).document(1)
    assert reader.document(2) == b"\2" * 400
