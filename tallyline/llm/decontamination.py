"""Finds test items of a benchmark in documents, small edits included.

An item of ``m`` characters may be changed by ``k = m * ERROR_SHARE`` inserted,
deleted or replaced characters. It is split into ``k + 1`` pieces, so at least
one piece stands unchanged in every such copy. An Aho-Corasick automaton finds
all pieces of all items in one pass over a text; around each hit Myers'
bit-parallel algorithm computes the smallest edit distance exactly.

Items and texts are compared in lower case with every run of white space as one
space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
BLOCK_CHARS = 8_000_000

MATCHES = "array<struct<item_id: bigint, distance: int>>"
_MATCHES_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))


def normalize(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_distance_within(pattern: str, text: str, most: int) -> int | None:
    """The smallest edit distance of ``pattern`` to any substring of ``text``, if at most ``most``.

    Each bit of ``up`` and ``down`` says whether the distance of a pattern
    prefix rises or falls by one from the row above, so one text character
    costs a few operations on integers as long as the pattern.
    """
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = every, 0, len(pattern)
    best = distance
    for c in text:
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | (every & ~(diagonal | up))
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
            best = min(best, distance)
        right_up, right_down = right_up << 1, right_down << 1
        up = every & (right_down | ~(diagonal | right_up))
        down = every & right_up & diagonal
    return best if best <= most else None


class ItemIndex:
    """The pieces of a block of items, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float = ERROR_SHARE) -> None:
        self.items = [(item_id, text, int(len(text) * error_share)) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int]]:
        """``(item_id, distance)`` of every item within its budget, in the order of the items."""
        hits: dict[int, list[int]] = defaultdict(list)
        if len(self.automaton):
            for end, (length, uses) in self.automaton.iter(text):
                for number, offset in uses:
                    hits[number].append(end + 1 - length - offset)
        found = []
        for number in sorted(hits):
            item_id, item, budget = self.items[number]
            distances = [edit_distance_within(item, text[a:b], budget) if item not in text[a:b] else 0
                         for a, b in _spans(sorted(set(hits[number])), len(item), budget)]
            distances = [d for d in distances if d is not None]
            if distances:
                found.append((item_id, min(distances)))
        return found


def _spans(starts: list[int], length: int, budget: int) -> Iterator[tuple[int, int]]:
    """The stretches around possible starts, overlapping ones joined, so that no character is read twice."""
    begin = end = None
    for start in starts:
        a, b = max(0, start - budget), start + length + budget
        if end is None or a > end:
            if end is not None:
                yield begin, end
            begin = a
        end = b
    if end is not None:
        yield begin, end


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size; null and blank items are left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = normalize(row["text"])
        if text:
            if block and size + len(text) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((row["item_id"], text))
            size += len(text)
    yield block


def benchmark_matches(text: Column, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> Column:
    """An array of ``item_id, distance`` for the items that a text column holds.

    The items are sent to the tasks in blocks of at most ``BLOCK_CHARS``
    characters, each searched in its own pass over the text.
    """
    def search_for(items: list[tuple[int, str]]) -> Column:
        held = benchmark.sparkSession.sparkContext.broadcast(items)

        @F.arrow_udf(MATCHES)
        def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = ItemIndex(held.value, error_share)
            for texts in batches:
                found = [index.search(normalize(t.as_py())) for t in texts]
                yield pa.array([[{"item_id": i, "distance": d} for i, d in row] for row in found], _MATCHES_ARROW)

        return matches(text)

    return reduce(F.concat, map(search_for, _blocks(benchmark)))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``doc_id, item_id, distance`` for every document that holds a test item.

    ``distance`` is the item's smallest edit distance in the text. A repeated
    document or item gives repeated rows; null and blank texts or items match
    nothing; null ids are passed on.
    """
    found = docs.select("doc_id", F.explode(benchmark_matches(F.col("text"), benchmark, error_share)).alias("_m"))
    return found.select("doc_id", "_m.item_id", "_m.distance")


def without_contamination(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text holds no test item."""
    return docs.where(F.size(benchmark_matches(F.col("text"), benchmark, error_share)) == 0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, small edits included."""
    return contaminated_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                  spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
