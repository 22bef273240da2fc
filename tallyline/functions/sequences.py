"""Array expressions for ordered item sequences and their neighbor windows.

A sequence is a line split at every single space. For a position holding item
``a`` its *window* is the later positions up to, not including, the next
position holding ``a``, or the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_items(line: Column | str) -> Column:
    """Split at every single space, keeping leading and inner empty fields.

    Trailing empty fields are dropped, so ``''`` gives ``['']``, ``'   '`` gives
    ``[]`` and ``'a b  '`` gives ``['a', 'b']``. A tab is an ordinary character.
    ``rtrim`` removes only U+0020, which is exactly the trailing-field rule.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (F.when((line != F.lit("")) & (trimmed == F.lit("")),
                   F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def suffix_neighbors(items: Column | str, item: Column | str) -> Column:
    """Every element after the first occurrence of ``item``, other than ``item``.

    The windows of one item never overlap and together cover every later
    position after its first occurrence, so within one sequence the count of
    ``b`` in the windows of ``a`` is the number of ``b`` after the first ``a``.
    This gives all of an item's window members with one slice per distinct
    item instead of one per position.
    """
    items, item = _col(items), _col(item)
    first = F.array_position(items, item)
    return F.array_remove(F.slice(items, first + 1, F.size(items) - first), item)


def next_occurrence_window(items: Column | str, pos: Column | str) -> Column:
    """The window of the 0-based position ``pos``: the items up to its next repeat."""
    items, pos = _col(items), _col(pos)
    tail = F.slice(items, pos + 2, F.greatest(F.size(items) - pos - 1, F.lit(0)))
    stop = F.array_position(tail, F.element_at(items, pos + 1))
    return F.slice(tail, F.lit(1),
                   F.when(stop > 0, stop - 1).otherwise(F.size(tail)).cast("int"))


def run_starts(sorted_array: str) -> Column:
    """0-based indexes where a new run of equal values starts in a sorted array column.

    Takes a column *name*: expressions inside a lambda are evaluated once per
    element, so the array must already be a column, not an expression.
    """
    w = F.col(sorted_array)
    n = F.size(w)
    return F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                    lambda i: (i == 0) | (w[i] != w[i - 1]))


def run_counts(sorted_array: str, starts: str) -> Column:
    """Count map of a sorted array column from its run starts (see :func:`run_starts`).

    Each run of equal values becomes one entry, so counting a window of ``w``
    members costs a sort and one pass, not a scan per distinct member. An
    empty array gives an empty map.
    """
    w, s = F.col(sorted_array), F.col(starts)
    n = F.size(w)
    ends = F.concat(F.slice(s, 2, F.greatest(F.size(s) - 1, F.lit(0))), F.array(n))
    counts = F.zip_with(s, ends, lambda a, b: (b - a).cast("bigint"))
    keys = F.transform(s, lambda i: w[i])
    return (F.when(n == 0, F.create_map().cast("map<string,bigint>"))
            .otherwise(F.map_from_arrays(keys, counts)))
