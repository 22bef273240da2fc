"""Line dedup, repeated text, near-duplicates and decontamination against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import decontamination, line_dedup, repeated_text, simhash
from tallyline.llm.components import connected_components
from tallyline.llm.cuckoo import CuckooFilter
from tests.test_plans import SPLIT_ALL

SCHEMA = "doc_id bigint, text string, n_lines int"


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_cuckoo_filter_finds_all_and_forgets_removed():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 5000, np.uint64)
    held = CuckooFilter.sized_for(len(keys))
    held.insert(keys)
    assert not held.full and held.contains(keys).all()
    held.remove(keys[:2500])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(keys[2500:]).all() and held.contains(keys[:2500]).mean() < 0.01
    tiny = CuckooFilter.sized_for(1)
    tiny.insert(keys)
    assert tiny.full and tiny.contains(keys).all()


LINE = "This line is long enough to be counted as shared."


def test_shared_lines_go_except_from_the_last_document(spark):
    texts = [f"own {i}\n  {LINE.upper() if i % 2 else LINE}\t\n{LINE}" for i in range(5)]
    data = [(i, t, 9) for i, t in enumerate(texts)] + [(7, None, 9), (8, "", 9), (None, "short\nshort", None)]
    found = line_dedup.drop_shared_lines(spark.createDataFrame(data, SCHEMA))
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    want = [(i, f"own {i}", 3, 2) for i in range(4)] + [(4, texts[4], 3, 0), (7, None, 1, 0), (8, "", 1, 0),
                                                       (None, "short\nshort", 2, 0)]
    assert rows(found, *found.columns) == sorted(want, key=str)


def test_deleting_a_document_brings_its_lines_back(spark):
    docs = spark.createDataFrame([(i, LINE, 0) for i in range(4)], SCHEMA)
    index = line_dedup.build_index(docs)
    assert line_dedup.lines_to_drop(index).count() == 0
    index = line_dedup.add_documents(index, spark.createDataFrame([(9, LINE, 0)], SCHEMA))
    assert rows(line_dedup.lines_to_drop(index), "doc_id") == [(0,), (1,), (2,), (3,)]
    index = line_dedup.delete_documents(index, spark.createDataFrame([(9,)], "doc_id bigint"))
    assert line_dedup.lines_to_drop(index).count() == 0
    assert rows(index.references, "n_docs", "last_doc") == [(4, 3)]
    assert line_dedup.possible_hits(index, index.postings).count() == 0
    assert line_dedup.possible_hits(index, index.postings, screen_bytes=0).count() == 4


def test_repeated_text_equals_brute_force(spark):
    rng = random.Random(4)
    passage = "".join(rng.choice("abcé ") for _ in range(300))
    texts = ["".join(rng.choice("xyz") for _ in range(rng.randrange(200))) + passage[rng.randrange(80):] +
             "".join(rng.choice("xyz") for _ in range(150)) for _ in range(12)]
    texts += ["a" * 700, "ab" * 200, texts[0], None, "", "k" * 119, "0123456789" * 11]
    length, raws = 120, [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    want = []
    for i, raw in enumerate(raws):
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            if counts[raw[at:at + length]] > 1:
                gone[at:at + length] = True
        want.append((i, len(raw), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int), 0]) == 1).sum()),
                     np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    found = repeated_text.drop_repeated_text(docs, length)
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found.collect()]
    assert sorted(got) == want


def test_runs_of_a_very_common_anchor_are_split(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_ALL}
    try:
        for k, v in SPLIT_ALL.items():
            spark.conf.set(k, v)
        runs = spark.range(20000).selectExpr("if(id < 19000, -1, id div 2) AS anchor", "id div 4 AS whole", "uuid() AS place")
        found = repeated_text._met_again(runs)
        assert rows(found.groupBy("mixed").count(), "mixed", "count") == [(False, 1000), (True, 19000)]
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_components_of_a_chain_a_ring_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 1), (1, 2), (2, 3), (7, 7), (3, 1)]
    found = connected_components(spark.createDataFrame(links, "u bigint, v bigint"))
    want = [(i, 10) for i in range(11, 41)] + [(2, 1), (3, 1)]
    assert {tuple(r) for r in found.collect()} == set(want)


def test_fingerprint_components_equal_brute_force(spark):
    """Crowded variants, single bits and chains, on fingerprints given as such."""
    rng = random.Random(5)
    center = rng.getrandbits(64)
    prints = {center ^ (1 << a) ^ (1 << b) for a in range(6) for b in range(40, 46)} | {center}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base, base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)), base ^ (7 << rng.randrange(60))}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    root = {p: p for p in signed}
    for _ in signed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
        if not changed:
            break
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint"))
    found = dict(signed_pair for signed_pair in ((r["node"], r["root"]) for r in connected_components(links).collect()))
    assert {p: found.get(p, p) for p in signed} == root


def test_near_duplicates_keep_one_row(spark):
    text = " ".join(f"w{i}" for i in range(400))
    data = [(5, text, 1), (3, text.upper(), 1), (4, "other words stand here", 1), (8, None, 1), (9, " \n", 1), (None, None, 1)]
    docs = spark.createDataFrame(data, SCHEMA)
    assert rows(simhash.near_duplicate_components(docs), "doc_id", "component_id") == sorted(
        [(5, 3), (3, 3), (4, 4), (8, 8), (9, 8), (None, 8)], key=str)
    assert rows(simhash.keep_one_per_component(docs), "doc_id") == [(3,), (4,), (8,)]
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0


def _distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(6)
    for _ in range(400):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 80)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(90)))
        assert decontamination.edit_distance_within(pattern, text, 100) == _distance(pattern, text)


def test_edited_items_are_found(spark):
    item = "what is the capital of the largest country by area on this planet, and when was it first named?"
    near = item.replace("capital", "capitol").replace("planet,", "planet").upper().replace(" ", "\n ")
    far = item.replace("the", "a").replace("is", "was")
    docs = spark.createDataFrame([(1, f"x {item} y", 0), (2, f"start {near}", 0), (3, far, 0), (4, None, 0), (5, "", 0),
                                  (1, item, 0)], SCHEMA)
    items = spark.createDataFrame([(10, item), (11, None), (12, " "), (13, "unseen item")], "item_id bigint, text string")
    assert rows(decontamination.contaminated_documents(docs, items), "doc_id", "item_id", "distance") == [
        (1, 10, 0), (1, 10, 0), (2, 10, 2)]
    assert rows(decontamination.without_contamination(docs, items), "doc_id") == [(3,), (4,), (5,)]
    assert decontamination.without_contamination(docs, items.limit(0)).count() == 6


@pytest.mark.parametrize("clean", [line_dedup.drop_shared_lines, repeated_text.drop_repeated_text])
def test_empty_tables(spark, clean):
    assert clean(spark.createDataFrame([], SCHEMA)).where(F.lit(True)).count() == 0
