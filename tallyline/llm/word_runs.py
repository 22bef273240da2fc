"""Periodic runs of words, such as a sentence said over and over.

A run is a stretch of words with period q: words q apart are equal. It has at
least ``MIN_WORDS`` words and two periods, and no neighboring word extends it.

Runs are found on a grammar of the text. Re-Pair replaces the most frequent
pair of neighbors by a new symbol until no pair repeats. What is left is paired
up into a tree, so that every run crosses the middle of some symbol. Each symbol
is searched once, however often it stands in the text: the stretches across its
middle are moved to all its places, and those that a neighboring word extends
give way to the longer ones around them.

A run repeats windows of ``MIN_WORDS // 2`` words. Only stretches covered by
windows met twice in a text go into the grammar, which leaves out most texts.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# Equal stretches are measured in powers of two up to this one, and in steps of it beyond.
TOP_LEVEL = 10
# Pairs of positions compared at once.
COMPARED = 1 << 20

RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RESULT = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                     ("collapsed", pa.binary())])


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of 64-bit numbers."""
    mixed = (a ^ (b * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x7F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _repeating(ids: np.ndarray) -> np.ndarray:
    """Which words lie in a window of ``MIN_WORDS // 2`` words that the text has twice."""
    width = MIN_WORDS // 2
    hashes = ids[:len(ids) - width + 1].astype(np.uint64)
    for i in range(1, width):
        hashes = _mixed(hashes, ids[i:len(ids) - width + 1 + i].astype(np.uint64))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    change = np.zeros(len(ids) + 1, np.int64)
    if same.any():
        twice = np.zeros(len(hashes), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at = np.flatnonzero(twice)
        np.add.at(change, at, 1)
        np.add.at(change, at + width, -1)
    return np.cumsum(change[:-1]) > 0


def build_grammar(text: list[int]) -> list[tuple[int, int]]:
    """Rules ``(left, right)`` of a tree over ``text``: rule k makes symbol ``max(text) + 1 + k``, the last the whole."""
    symbols, rules, new = list(text), [], max(text) + 1
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    places = defaultdict(set)
    for at in range(end - 1):
        places[symbols[at], symbols[at + 1]].add(at)
    queue = [(-len(where), pair) for pair, where in places.items() if len(where) > 1]
    heapify(queue)
    while queue:
        count, pair = heappop(queue)
        where = places.get(pair, ())
        if len(where) != -count:
            if len(where) > 1:
                heappush(queue, (-len(where), pair))
            continue
        del places[pair]
        touched, used = set(), 0
        for at in sorted(where):
            follower = after[at]
            # The pair may be gone where it overlaps with itself, as in x x x.
            if follower == end or (symbols[at], symbols[follower]) != pair:
                continue
            ahead, behind = after[follower], before[at]
            if behind >= 0:
                places[symbols[behind], pair[0]].discard(behind)
                places[symbols[behind], new].add(behind)
                touched.add((symbols[behind], new))
            if ahead < end:
                places[pair[1], symbols[ahead]].discard(follower)
                places[new, symbols[ahead]].add(at)
                touched.add((new, symbols[ahead]))
                before[ahead] = at
            symbols[at], symbols[follower], after[at] = new, -1, ahead
            used += 1
        if used:
            rules.append(pair)
            new += 1
        for other in touched:
            if len(places[other]) > 1:
                heappush(queue, (-len(places[other]), other))
    rest = [s for s in symbols if s >= 0]
    while len(rest) > 1:
        pairs = list(zip(rest[::2], rest[1::2]))
        rules += pairs
        rest = [*range(new, new + len(pairs)), *rest[2 * len(pairs):]]
        new += len(pairs)
    return rules


class _Stretches:
    """Lengths of equal stretches of one text, by hashes of all its stretches of 1, 2, 4, ... words."""

    def __init__(self, text: np.ndarray) -> None:
        top = min(TOP_LEVEL, len(text).bit_length())
        self.pad = 1 << top
        # Numbers of their own around the text end every comparison there.
        edge = np.arange(2 * self.pad, dtype=np.uint64) + np.uint64(1 << 40)
        self.levels = [np.concatenate([edge[:self.pad], text.astype(np.uint64), edge[self.pad:]])]
        for k in range(top):
            last = self.levels[-1]
            self.levels.append(_mixed(last[:-(1 << k)], last[1 << k:]))

    def equal(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; with ``back``, how many before them do."""
        a, b, length = a + self.pad, b + self.pad, np.zeros(len(a), np.int64)

        def grow(k: int, chosen: np.ndarray | slice) -> np.ndarray:
            level, shift = self.levels[k], -length[chosen] - (1 << k) if back else length[chosen]
            x, y = a[chosen] + shift, b[chosen] + shift
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(level))
            same = inside & (level[np.where(inside, x, 0)] == level[np.where(inside, y, 0)])
            length[chosen] += same * (1 << k)
            return same

        top, active = len(self.levels) - 1, np.arange(len(a))
        while len(active):
            active = active[grow(top, active)]
        for k in range(top - 1, -1, -1):
            grow(k, slice(None))
        return length


def _smallest_periods(starts: np.ndarray, ends: np.ndarray, periods: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Places of the smallest period for each stretch."""
    order = np.lexsort((periods, ends, starts, *keys))
    columns = [c[order] for c in (starts, ends, *keys)]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return order[new]


def _runs_in(text: np.ndarray) -> np.ndarray:
    """Rows ``start, end, period`` of all runs of a text of small numbers."""
    rules, base = build_grammar(text.tolist()), int(text.max()) + 1
    sizes = [1] * base
    for left, right in rules:
        sizes.append(sizes[left] + sizes[right])
    places: list = [[] for _ in sizes]
    places[-1] = [0]
    for k in range(len(rules) - 1, -1, -1):
        left, right = rules[k]
        here = places[base + k]
        if sizes[left] >= 2:
            places[left] += here
        if sizes[right] >= 2:
            places[right] += [p + sizes[left] for p in here]
    long = [k for k in range(len(rules)) if sizes[base + k] >= MIN_WORDS]
    if not long:
        return np.empty((0, 3), np.int64)
    first = np.array([places[base + k][0] for k in long], np.int64)
    last = first + [sizes[base + k] for k in long]
    middle = first + [sizes[rules[k][0]] for k in long]
    stretches, found = _Stretches(text), []
    widths = np.cumsum((last - first) // 2)
    at = 0
    while at < len(long):
        until = max(at + 1, int(np.searchsorted(widths, (widths[at - 1] if at else 0) + COMPARED, "right")))
        found.append(_across(stretches, text, first[at:until], middle[at:until], last[at:until], at))
        at = until
    starts, ends, periods, owners = np.concatenate(found, axis=1)
    copies = np.array([len(places[base + k]) for k in long], np.int64)[owners]
    moved = np.concatenate([np.array(places[base + long[o]], np.int64) - first[o] for o in owners.tolist()] or [first[:0]])
    starts, ends, periods = (np.repeat(c, copies) for c in (starts, ends, periods))
    starts, ends = starts + moved, ends + moved
    # Whatever a neighboring word extends is part of a longer stretch that was found too.
    grows = (starts > 0) & (text[starts - 1] == text[starts - 1 + periods])
    grows |= (ends < len(text)) & (text[np.minimum(ends, len(text) - 1)] == text[ends - periods])
    starts, ends, periods = starts[~grows], ends[~grows], periods[~grows]
    chosen = _smallest_periods(starts, ends, periods)
    return np.stack([starts[chosen], ends[chosen], periods[chosen]], axis=1)


def _across(stretches: _Stretches, text: np.ndarray, first: np.ndarray, middle: np.ndarray, last: np.ndarray,
            offset: int) -> np.ndarray:
    """Stretches inside each symbol across its middle, two periods long at least: start, end, period, symbol."""
    found = []
    for before in (True, False):
        # One full period lies before the middle, or after it.
        most = np.minimum((last - first) // 2, middle - first if before else last - middle)
        owner = np.repeat(np.arange(len(first)), most)
        period = np.arange(len(owner)) - np.repeat(np.cumsum(most) - most, most) + 1
        center = middle[owner]
        meets = text[center - period] == text[center] if before else text[center - 1] == text[center + period - 1]
        owner, period, center = owner[meets], period[meets], center[meets]
        one, other = (center - period, center) if before else (center, center + period)
        start = one - np.minimum(stretches.equal(one, other, back=True), one - first[owner])
        end = other + np.minimum(stretches.equal(one, other), last[owner] - other)
        enough = end - start >= np.maximum(MIN_WORDS, 2 * period)
        found.append(np.stack([start, end, period, owner])[:, enough])
    start, end, period, owner = np.concatenate(found, axis=1)
    chosen = _smallest_periods(start, end, period, owner)
    return np.stack([start, end, period, owner + offset])[:, chosen]


def find_runs(words: list[bytes]) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in ``words``, by start and period."""
    none = np.empty((0, 3), np.int64)
    if len(words) < MIN_WORDS:
        return none
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) > len(words) - MIN_WORDS // 2:
        return none
    inside = _repeating(ids)
    if not inside.any():
        return none
    # The words between two stretches become one word of its own.
    kept = np.flatnonzero(inside | np.append(True, inside[:-1]))
    text = np.where(inside[kept], ids[kept], len(numbers) + np.arange(len(kept)))
    text = np.unique(text, return_inverse=True)[1]
    runs = _runs_in(text)
    runs = np.stack([kept[runs[:, 0]], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def word_runs(text: Column) -> Column:
    """``runs`` (start and length in words, period) of a text, and ``collapsed``, its words without repeats.

    Words are separated by ASCII white space. A word is left out of ``collapsed``
    if a run holds it after the run's first period; the others are joined by a
    space. Null and empty texts have no words and no runs.
    """
    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: binary>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = (value.as_py() or b"").split()
            runs = find_runs(words)
            if len(runs):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            rows.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()],
                         "collapsed": b" ".join(words)})
        return pa.array(rows, _RESULT)

    return found(text.cast("binary"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` (see :func:`word_runs`), in place of columns of these names."""
    found = docs.withColumn("_found", word_runs(F.col("text")))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed").cast("string")}).drop("_found")
