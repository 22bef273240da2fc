"""Co-occurrence of items in ordered sequences: pairs, stripes and frequencies.

A sequence is a non-null line split at every single space (trailing empty
fields dropped, leading and inner ones kept as the item ``''``). For a
position holding item ``a`` its window is the later positions before the next
position holding ``a``, else the end of the line. ``cnt(a, b)`` is how often
``b`` stands in a window of ``a`` over all sequences; windows never cross
lines, and items compare exactly.

All operators are built-in expressions: per-line work is done with array
functions inside one row (no shuffle). What crosses the network are the
neighbors of an item in a line, as one text, and for the most frequent items
pair counts (see :func:`gathered_occurrences`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyline.functions.sequences import (next_occurrence_window, run_counts,
                                           run_starts, split_items,
                                           suffix_neighbors)
from tallyline.session import stored

# Window members that one task counts: few enough that it does so in memory.
PAIRS_PER_TASK = 2_000_000
# An item with more than this share of all window members is spread over several tasks.
FREQUENT_SHARE = 0.01
# Bytes of window members that are counted in one go.
COUNTED_BYTES = 4 << 20


def split_sequences(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """``keep..., items``: each non-null line as an ordered ``array<string>``."""
    return lines.where(F.col(line).isNotNull()).select(*keep, split_items(F.col(line)).alias("items"))


def neighbor_pairs(seqs: DataFrame, keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """``keep..., pos, item, neighbor_pos, neighbor``: every (position, window member).

    Positions are 0-based. A line of ``n`` distinct items gives ``n(n-1)/2`` rows.
    """
    per_pos = seqs.select(*keep, "items", F.posexplode("items").alias("pos", "item"))
    windows = per_pos.select(*keep, "pos", "item",
                             next_occurrence_window(F.col("items"), F.col("pos")).alias("_w"))
    return windows.select(*keep, "pos", "item", F.posexplode("_w").alias("_k", "neighbor")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "item",
        (F.col("pos") + F.col("_k") + 1).cast("int").alias("neighbor_pos"), "neighbor")


def occurrence_stripes(seqs: DataFrame, keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """``keep..., pos, item, stripe``: per position, its window counted into a map.

    Empty windows give empty maps. The count map is built by sorting the
    window and measuring runs, all inside the row.
    """
    per_pos = seqs.select(*keep, "items", F.posexplode("items").alias("pos", "item"))
    sorted_windows = per_pos.select(
        *keep, F.col("pos").cast("int").alias("pos"), "item",
        F.sort_array(next_occurrence_window(F.col("items"), F.col("pos"))).alias("_w"))
    with_starts = sorted_windows.select(*keep, "pos", "item", "_w", run_starts("_w").alias("_s"))
    return with_starts.select(*keep, "pos", "item", run_counts("_w", "_s").alias("stripe"))


def neighbor_occurrences(seqs: DataFrame, by: tuple[str, ...] = (), outer: bool = False,
                         only: list[str] | None = None, distinct: bool = False) -> DataFrame:
    """``by..., item, neighbor``: one row per window membership, without positions.

    Uses the suffix rule (see ``suffix_neighbors``): per distinct item of a
    line, the non-``item`` elements after its first occurrence. With
    ``outer=True`` an item with no window member still gives one row with a
    null neighbor, so items with only empty windows stay visible. ``only``
    names the items whose windows are wanted, if not all. With ``distinct=True``
    each neighbor of an item counts once per line.
    """
    per_item = seqs.select(*by, "items", F.explode(F.array_distinct("items")).alias("item"))
    if only is not None:
        per_item = per_item.where(F.col("item").isin(only))
    explode = F.explode_outer if outer else F.explode
    members = suffix_neighbors("items", "item")
    return per_item.select(*by, "item", explode(F.array_distinct(members) if distinct else members).alias("neighbor"))


def distinct_neighbor_occurrences(seqs: DataFrame) -> DataFrame:
    """``item, neighbor``: every neighbor of an item once per line.

    The rows of an item are in one task, unless it is frequent (see
    :func:`gathered_occurrences`), so that a task needs one sketch or set for it.
    """
    return _of_all(gathered_occurrences(seqs, _item_totals(seqs), distinct=True), lambda part: part)


def gathered_occurrences(seqs: DataFrame, totals: DataFrame, by: tuple[str, ...] = (),
                         outer: bool = False, distinct: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """:func:`neighbor_occurrences` in two parts: those of most items, and those of the few frequent ones.

    Most pairs of rare items are seen once or twice, so counting them before a
    shuffle saves nothing and fills the memory. Their window members travel as
    one text for each item of a line instead, to as many tasks as can count them
    in memory. All rows of an item are then in one task, and grouping them by
    item or pair needs no further shuffle.

    An item with more than ``FREQUENT_SHARE`` of all window members would hold up
    its task. There are few of them and their pairs recur, so their rows are left
    where they are, to be counted before they are shuffled. ``totals`` is
    :func:`pair_marginals`. The second part is None if no item is that frequent.
    """
    texts, frequent = _gathered_texts(seqs, totals, by, outer)
    members = F.array_remove(F.split("_text", " "), F.col("item"))
    explode = F.explode_outer if outer else F.explode
    rare = texts.select(*by, "item", explode(F.array_distinct(members) if distinct else members).alias("neighbor"))
    if not frequent:
        return rare, None
    return rare, neighbor_occurrences(seqs, by, outer, frequent, distinct)


def _gathered_texts(seqs: DataFrame, totals: DataFrame, by: tuple[str, ...] = (),
                    outer: bool = False) -> tuple[DataFrame, list[str]]:
    """The :func:`_suffix_texts` of most items, with all of an item in one task, and the names of the frequent items."""
    everything = totals.agg(F.sum("total")).first()[0] or 0
    frequent = [r["item"] for r in totals.groupBy("item").agg(F.sum("total").alias("total"))
                .where(F.col("total") > FREQUENT_SHARE * everything).select("item").collect()]
    tasks = max(seqs.sparkSession.sparkContext.defaultParallelism, math.ceil(everything / PAIRS_PER_TASK))
    return _suffix_texts(seqs, frequent, by, outer).repartition(tasks, *by, "item"), frequent


def _first_places(items: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct item of a line: its first place in the flattened ``items``, its line and the size of its windows.

    An item's windows hold all places after its first one, but for its own.
    """
    sizes = pc.fill_null(pc.list_value_length(items), 0).to_numpy()
    words = items.flatten().dictionary_encode()
    lines = np.repeat(np.arange(len(sizes)), sizes)
    _, firsts, places = np.unique(lines * len(words.dictionary) + words.indices.to_numpy(), return_index=True,
                                  return_counts=True)
    order = np.argsort(firsts)
    firsts, places = firsts[order], places[order]
    return firsts, lines[firsts], np.cumsum(sizes)[lines[firsts]] - firsts - places


def _suffix_texts(seqs: DataFrame, without: list[str], by: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """``by..., item, _text``: per distinct item of a line, what follows its first place, joined by spaces.

    That is the item's window members and its own repeats. Items contain no
    space, so the text splits back into them. An item without window members is
    left out, or with ``outer=True`` has a null text. The items in ``without``
    are left out too.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(by))
            firsts, lines, members = _first_places(lists)
            items = lists.flatten()
            wanted = ~pc.is_in(items, value_set=pa.array(without, items.type)).to_numpy(zero_copy_only=False)[firsts]
            if not outer:
                wanted &= members > 0
            firsts, lines, members = firsts[wanted], lines[wanted], members[wanted]
            joined = pc.binary_join(pa.ListArray.from_arrays([0, len(items)], items), " ")[0].as_buffer().to_pybytes()
            starts = np.append(0, np.cumsum(pc.binary_length(items).to_numpy() + 1))
            begins = starts[firsts + 1]
            ends = starts[np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())[lines]] - 1
            # The texts of a long line are far larger than the line.
            for part in _parts(np.maximum(ends - begins, 0)):
                found = [joined[a:b] if n else None
                         for a, b, n in zip(begins[part].tolist(), ends[part].tolist(), members[part].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(pa.array(lines[part])) for k in range(len(by))),
                     items.take(pa.array(firsts[part])), pa.array(found, pa.binary()).view(pa.string())],
                    [*by, "item", "_text"])

    schema = seqs.select(*by, F.lit("").alias("item"), F.lit("").alias("_text")).schema
    return seqs.select(*by, "items").mapInArrow(texts, _nullable(schema))


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType) for f in schema])


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of consecutive rows, cut wherever another ``COUNTED_BYTES`` are full."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // COUNTED_BYTES)) + 1
    ends = [0, *cuts.tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(ends, ends[1:]) if a < b)


def _count_texts(texts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``by..., item, neighbor, cnt, total``: the window members in ``texts``, and their number for each item.

    All texts of an item are in one task.
    """
    keys = [*by, "item"]
    zero = F.lit(0).cast("bigint")
    schema = _nullable(texts.select(*keys, F.lit("").alias("neighbor"), zero.alias("cnt"), zero.alias("total")).schema)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of their item. The last item of a piece may go on in the next one.
        item, parts = None, []
        for piece in _pieces(batches):
            firsts, groups, neighbors, counts = _count_piece(piece, len(keys))
            ends = np.searchsorted(groups, np.arange(len(firsts) + 1))
            names = [[piece.column(k)[int(firsts[at])] for k in range(len(keys))] for at in (0, -1)]
            done = 0
            if parts and names[0] == item:
                parts.append((neighbors[:ends[1]], counts[:ends[1]]))
                done = 1
                if len(firsts) == 1:
                    parts = [_merged(parts)]
                    continue
            if parts:
                yield rows_of_item(item, *_merged(parts))
            inner = slice(ends[done], ends[-2])
            if inner.start < inner.stop:
                totals = np.add.reduceat(counts[inner], ends[done:-2] - ends[done])
                rows = pa.array(firsts[groups[inner]])
                yield batch_of([*(piece.column(k).take(rows) for k in range(len(keys))), neighbors[inner],
                              counts[inner], totals[groups[inner] - done]])
            item, parts = names[-1], [(neighbors[ends[-2]:], counts[ends[-2]:])]
        if parts:
            yield rows_of_item(item, *_merged(parts))

    def batch_of(columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                          [*keys, "neighbor", "cnt", "total"])

    def rows_of_item(item: list[pa.Scalar], neighbors: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return batch_of([*(pa.repeat(k, len(counts)) for k in item), neighbors, counts,
                       np.full(len(counts), counts.sum())])

    return texts.sortWithinPartitions(*keys).mapInArrow(counted, schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` of texts, their last column, cut into pieces that are small enough to be counted in one go."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy()
        yield from (batch.slice(part.start, part.stop - part.start) for part in _parts(sizes))


def _count_piece(piece: pa.RecordBatch, n_keys: int) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The first row of each item (its key columns come first), and per pair its item's number, neighbor and count."""
    change = np.zeros(piece.num_rows, bool)
    change[0] = True
    for k in range(n_keys):
        codes = piece.column(k).dictionary_encode(null_encoding="encode").indices.to_numpy()
        change[1:] |= codes[1:] != codes[:-1]
    members = pc.split_pattern(piece.column(n_keys), " ")
    words = members.flatten().dictionary_encode()
    group = np.repeat(np.cumsum(change) - 1, pc.list_value_length(members).to_numpy())
    pairs, counts = np.unique(group * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
    groups, codes = np.divmod(pairs, len(words.dictionary))
    firsts = np.flatnonzero(change)
    items = piece.column(n_keys - 1).take(pa.array(firsts))
    own = pc.fill_null(pc.index_in(items, value_set=words.dictionary), -1).to_numpy()
    others = codes != own[groups]
    groups, codes, counts = groups[others], codes[others], counts[others]
    return firsts, groups, words.dictionary.take(pa.array(codes)), counts


def _merged(parts: list[tuple[pa.Array, np.ndarray]]) -> tuple[pa.Array, np.ndarray]:
    """One item's neighbors and counts from several parts."""
    if len(parts) == 1:
        return parts[0]
    words = pa.concat_arrays([neighbors for neighbors, _ in parts]).dictionary_encode()
    counts = np.zeros(len(words.dictionary), np.int64)
    np.add.at(counts, words.indices.to_numpy(), np.concatenate([c for _, c in parts]))
    return words.dictionary, counts


def _of_all(parts: tuple[DataFrame, DataFrame | None], result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``result`` of both parts of :func:`gathered_occurrences`, which share no item."""
    return reduce(DataFrame.unionByName, [result(part) for part in parts if part is not None])


def _item_totals(seqs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return stored(pair_marginals(seqs, by), "item-totals")


def _counted(occurrences: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``by..., item, neighbor, cnt``; a null neighbor, of an item with only empty windows, counts 0."""
    return occurrences.groupBy(*by, "item", "neighbor").agg(F.count("neighbor").alias("cnt"))


def pair_counts(seqs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``by..., item, neighbor, cnt``: window counts summed over all sequences."""
    rare, frequent = _counted_pairs(seqs, _item_totals(seqs, by), by)
    rare = rare.drop("total")
    return rare if frequent is None else rare.unionByName(frequent)


def _counted_pairs(seqs: DataFrame, totals: DataFrame, by: tuple[str, ...]) -> tuple[DataFrame, DataFrame | None]:
    """``by..., item, neighbor, cnt`` in the two parts of :func:`gathered_occurrences`, the first with each item's ``total``.

    The window members are counted as columns, straight from the texts in which
    they travel, so that no row is made for each of them.
    """
    texts, frequent = _gathered_texts(seqs, totals, by)
    rare = _count_texts(texts, by)
    if not frequent:
        return rare, None
    return rare, _counted(neighbor_occurrences(seqs, by, only=frequent), by)


def pair_marginals(seqs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``by..., item, total``: the summed window length of each item that has a neighbor.

    Only window lengths are summed, from the places of a line, so no pair is
    ever built.
    """
    place = F.sequence(F.lit(1), F.size("items"))
    places = (seqs.where(F.size("items") > 0)
              .select(*by, "items", F.explode(F.arrays_zip(F.col("items").alias("item"), place.alias("place"))).alias("p"))
              .select(*by, "items", "p.item", "p.place"))
    # An item's windows hold all places from its first one on, except for its own.
    first = F.array_position("items", F.col("item")) == F.col("place")
    held = F.when(first, F.size("items") - F.col("place") + 1).otherwise(0) - 1
    return places.groupBy(*by, "item").agg(F.sum(held).cast("bigint").alias("total")).where(F.col("total") > 0)


def pair_frequencies(seqs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``by..., item, neighbor, rel_freq``: each pair count divided by its item's total.

    The totals, one row per item, are summed and written first. Only frequent
    items look theirs up: the planner broadcasts the totals when they are small
    and splits a hot item over several tasks otherwise. The pairs of any other
    item are in one task, which sums them itself. A null in ``by`` belongs to no
    group.
    """
    seqs = seqs.dropna(subset=list(by)) if by else seqs
    totals = _item_totals(seqs, by)
    shares, frequent = _counted_pairs(seqs, totals, by)
    if frequent is not None:
        shares = shares.unionByName(frequent.join(totals, [*by, "item"]))
    return shares.select(*by, "item", "neighbor", (F.col("cnt") / F.col("total")).alias("rel_freq"))


def count_stripes(seqs: DataFrame) -> DataFrame:
    """``item, stripe map<string, bigint>``: per item, its window counts over all sequences.

    Every item that occurs gets a row, with an empty map when all its windows
    are empty. Equivalent to summing ``occurrence_stripes`` per item, computed
    from pair counts.
    """
    return _of_all(gathered_occurrences(seqs, _item_totals(seqs), outer=True),
                   lambda part: fold_stripes(_counted(part), keep_empty=True))


def fold_stripes(counts: DataFrame, value: str = "cnt", keep_empty: bool = False) -> DataFrame:
    """``item, stripe``: fold long-form ``item, neighbor, value`` rows into one map per item.

    Rows with a null neighbor only mark the item as present (``keep_empty``).
    """
    entry = F.when(F.col("neighbor").isNotNull(), F.struct(F.col("neighbor"), F.col(value)))
    stripes = counts.groupBy("item").agg(F.map_from_entries(F.collect_list(entry)).alias("stripe"))
    if not keep_empty:
        stripes = stripes.where(F.size("stripe") > 0)
    return stripes


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """Element-wise sum of ``item, stripe`` count maps per item; empty maps are kept.

    An item's maps are brought together whole, so their entries are summed and
    folded without another shuffle.
    """
    entries = stripes.repartition("item").select("item", F.explode_outer("stripe").alias("neighbor", "cnt"))
    summed = entries.groupBy("item", "neighbor").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return fold_stripes(summed, keep_empty=True)


def normalize_stripes(stripes: DataFrame) -> DataFrame:
    """Divide each entry of a count map by the map's total; an empty map stays empty.

    The total is computed once per row and paired with every value through
    ``arrays_zip``: a lambda that referred to the total directly would have it
    inlined by the optimizer and recomputed for every entry.
    """
    values = F.map_values("stripe")
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    paired = F.arrays_zip(values.alias("v"), F.array_repeat(total, F.size(values)).alias("t"))
    shares = F.transform(paired, lambda e: e["v"] / e["t"])
    return stripes.select("item", F.map_from_arrays(F.map_keys("stripe"), shares).alias("stripe"))


def stripe_frequencies(seqs: DataFrame) -> DataFrame:
    """``item, stripe map<string, double>``: every item's neighbor shares, empty maps included.

    Shares are computed in long form (a window sum per item over aggregated
    pair counts) and folded afterwards; the fold reuses the window's
    partitioning by item, so no further shuffle is needed.
    """
    total = F.sum("cnt").over(Window.partitionBy("item"))

    def folded(part: DataFrame) -> DataFrame:
        shares = _counted(part).select("item", "neighbor", F.try_divide(F.col("cnt"), total).alias("share"))
        return fold_stripes(shares, value="share", keep_empty=True)

    return _of_all(gathered_occurrences(seqs, _item_totals(seqs), outer=True), folded).select(
        "item", F.col("stripe").cast("map<string,double>").alias("stripe"))


def pairs_to_stripes(counts: DataFrame) -> DataFrame:
    """``item, stripe map<string, double>`` from pair counts; items without pairs have no row."""
    return normalize_stripes(fold_stripes(counts))


def pair_report(seqs: DataFrame) -> DataFrame:
    """``item, neighbor, is_total, cnt``: pair counts plus one subtotal row per item.

    Subtotal rows have a null neighbor. Order with ``item, is_total desc, neighbor``.
    """
    pairs = pair_counts(seqs).select("item", "neighbor", F.lit(False).alias("is_total"), "cnt")
    totals = pair_marginals(seqs).select("item", F.lit(None).cast("string").alias("neighbor"),
                                         F.lit(True).alias("is_total"), F.col("total").alias("cnt"))
    return pairs.unionByName(totals)


def top_neighbors(seqs: DataFrame, k: int = 10) -> DataFrame:
    """``item, rank, neighbor, cnt, rel_freq``: the ``k`` most frequent neighbors per item.

    Ties break by neighbor in byte order. ``rel_freq`` divides by the item's
    total over all neighbors, not only the top ``k``. Ranking comes first, so
    each task cuts its pairs to ``k`` per item before they are shuffled.
    """
    order = Window.partitionBy("item").orderBy(F.desc("cnt"), F.asc("neighbor"))
    totals = _item_totals(seqs)
    ranked = _of_all(gathered_occurrences(seqs, totals),
                     lambda part: _counted(part).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return (ranked.join(totals, "item")
            .select("item", F.col("rank").cast("int").alias("rank"), "neighbor", "cnt",
                    (F.col("cnt") / F.col("total")).alias("rel_freq")))


def isolated_items(seqs: DataFrame) -> DataFrame:
    """``item, occurrences``: items all of whose windows are empty.

    A position's window is empty exactly when it is last in its line or the
    next position holds the same item, so one pass over positions decides it.
    """
    per_pos = seqs.select("items", F.posexplode("items").alias("pos", "item"))
    follower = F.try_element_at(F.col("items"), F.col("pos") + 2)
    has_neighbor = follower.isNotNull() & (follower != F.col("item"))
    return (per_pos.groupBy("item")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.max(has_neighbor).alias("_any"))
            .where(~F.col("_any"))
            .select("item", "occurrences"))
