"""The trie of all beginnings that conversations share.

A conversation is a sequence of turns. Every beginning of one, down to the
empty one, is a node, and each conversation belongs to all nodes on its way.
Serving systems cache such nodes: turns under a node need to be read once.

The turns of a conversation are laid out in columns, ``BLOCK_TURNS`` to a row,
and SQL's ROLLUP over these columns counts all beginnings in one pass. Longer
conversations go on in further rows. Each row carries a key of all turns before
it, which is the node where the row before ended, so rows of any depth are
rolled up together.

Sums over a subtree need no walk from node to node. Each node is owned by the
smallest conversation in it, so every conversation owns the last part of its
way, and what it repeats is the part before. A second ROLLUP adds up these parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.ordering import number_rows
from tallyline.session import fresh_path

BLOCK_TURNS = 8
# Rows of one conversation whose keys are combined first, before those of the whole.
CHAPTER_BLOCKS = 4096

_SLOTS = [f"t{i}" for i in range(BLOCK_TURNS)]


def _rollup_sql(measures: str) -> str:
    """One group for each beginning that ends in a row: its turns, how many of the columns it takes, and its members."""
    slots = ", ".join(_SLOTS)
    return f"""
        SELECT block, key_a, key_b, chars_before, array({slots}) AS turns, {BLOCK_TURNS} - bit_count(grouping_id()) AS taken,
               min(conv_id) AS conv_id, count(*) AS n_convs, {measures}
        FROM {{rows}}
        GROUP BY block, key_a, key_b, chars_before, ROLLUP({slots})
    """


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_turns(turns: DataFrame, order: list) -> DataFrame:
    """``turns`` with ``place`` (from 0) in its conversation by ``order``, and ``n_turns`` of that conversation.

    Conversations are numbered through as one sorted table, so a long one is spread over many tasks.
    """
    numbered = number_rows(turns, ["conv_id", *order], "_row")
    firsts = _stored(numbered.groupBy("conv_id").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("n_turns")),
                     "conversation-starts")
    return numbered.join(firsts, "conv_id").withColumn("place", F.col("_row") - F.col("_first")).drop("_row", "_first")


def _keys(block: str, turns) -> list:
    """Two 64-bit hashes of some turns in their block; both are 0 without a turn."""
    return [F.when(F.size(turns) > 0, h).otherwise(0) for h in (F.xxhash64(block, turns), F.xxhash64(turns, block))]


def _rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, n_turns, block, turns`` with the key and the characters of all turns before the block."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("id"),
        F.length(text).alias("chars"))
    numbered = number_turns(short, [F.asc_nulls_first("turn"), "id"])
    rows = (numbered.groupBy("conv_id", "n_turns", F.expr(f"place div {BLOCK_TURNS}").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "id", "chars"))).alias("t"))
            .withColumn("turns", F.transform("t", lambda t: F.struct(t["id"], t["chars"]))))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(ids.join(numbered.select("conv_id").distinct(), "conv_id", "left_anti").select(
            "conv_id", F.lit(0).cast("long").alias("n_turns"), F.lit(0).cast("long").alias("block"),
            F.array().cast(rows.schema["turns"].dataType).alias("turns")), allowMissingColumns=True)
    own_a, own_b = _keys("block", F.col("turns"))
    return _stored(_with_keys_before(rows.drop("t").withColumns({
        "own_a": own_a, "own_b": own_b, "own_chars": F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]),
        "chapter": F.expr(f"block div {CHAPTER_BLOCKS}")})), "conversation-rows")


def _with_keys_before(rows: DataFrame) -> DataFrame:
    """Combine the keys of a conversation's earlier rows, by chapters and then within each."""
    rows = _stored(rows, "conversation-blocks")
    combined = {"key_a": F.bit_xor("own_a"), "key_b": F.bit_xor("own_b"), "chars_before": F.sum("own_chars")}

    def before(df: DataFrame, window: Window) -> DataFrame:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({name: F.coalesce(total.over(earlier), F.lit(0)) for name, total in combined.items()})

    chapters = rows.groupBy("conv_id", "chapter").agg(
        F.bit_xor("own_a").alias("own_a"), F.bit_xor("own_b").alias("own_b"), F.sum("own_chars").alias("own_chars"))
    chapters = before(chapters, Window.partitionBy("conv_id").orderBy("chapter")).select(
        "conv_id", "chapter", *(F.col(c).alias(f"far_{c}") for c in combined))
    near = before(rows, Window.partitionBy("conv_id", "chapter").orderBy("block"))
    return near.join(chapters, ["conv_id", "chapter"]).select(
        "conv_id", "n_turns", "block", "turns", F.expr("key_a ^ far_key_a").alias("key_a"),
        F.expr("key_b ^ far_key_b").alias("key_b"), (F.col("chars_before") + F.col("far_chars_before")).alias("chars_before"))


def _rolled_up(rows: DataFrame, measures: str) -> DataFrame:
    """All nodes, with ``depth``, the keys of node and parent, and the characters of the parent's turns."""
    wide = rows.select("*", *(F.get("turns", F.lit(i)).alias(name) for i, name in enumerate(_SLOTS)))
    found = wide.sparkSession.sql(_rollup_sql(measures), rows=wide)
    # A group without its last turn repeats a shorter beginning; an empty one repeats the end of the row before.
    found = found.where("if(taken = 0, block = 0, get(turns, taken - 1) is not null)")
    node, parent = (F.slice("turns", 1, n) for n in (F.col("taken"), F.greatest(F.col("taken") - 1, F.lit(0))))
    (node_a, node_b), (parent_a, parent_b) = _keys("block", node), _keys("block", parent)
    return found.select(
        "conv_id", "n_convs", (F.col("block") * BLOCK_TURNS + F.col("taken")).alias("depth"),
        F.col("key_a").bitwiseXOR(node_a).alias("node_a"), F.col("key_b").bitwiseXOR(node_b).alias("node_b"),
        F.when(F.col("taken") > 0, F.col("key_a").bitwiseXOR(parent_a)).alias("parent_a"),
        F.when(F.col("taken") > 0, F.col("key_b").bitwiseXOR(parent_b)).alias("parent_b"),
        (F.col("chars_before") + F.aggregate(parent, F.lit(0).cast("long"), lambda n, t: n + t["chars"])).alias("chars_before"),
        *(c for c in found.columns if c not in ("block", "key_a", "key_b", "chars_before", "turns", "taken", "conv_id", "n_convs")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``turns`` (``conv_id, turn, role, text``), and where each conversation ends.

    Nodes: ``node_a, node_b`` (together the node's key), ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_chars``: for each node of the subtree, the characters
    of its last text times its members but one. Ends: ``conv_id, node_a, node_b``.

    Turns are ordered by ``turn``, null first; those of one number by a digest of
    role and text. Null roles and texts are empty, repeated rows are turns of
    their own, rows without a conv_id are left out. ``conversations`` may name
    (``conv_id``) conversations without any turn, which end in the root. Without
    any conversation there is no node.
    """
    rows = _rows(turns, conversations)
    owners = _stored(
        _rolled_up(rows, "max(n_turns) AS longest").groupBy("conv_id")
        .agg(F.min("chars_before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf")), "node-owners")
    total = F.sum(F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]))
    # A conversation that owns no node repeats others in full.
    copies = rows.groupBy("conv_id").agg(total.alias("total"))
    parts = _stored(copies.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "repeated-parts")
    nodes = _stored(_rolled_up(
        rows.join(parts, "conv_id"),
        "sum(leaf) AS n_leaves, sum(shared) AS shared, min_by(shared, conv_id) AS own_shared"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(parents, ["parent_a", "parent_b"], "left").join(children, ["node_a", "node_b"], "left")
             .select("node_a", "node_b", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                     F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                     F.expr("shared - own_shared - (n_convs - 1) * chars_before").alias("saved_chars")))
    own_a, own_b = _keys("block", F.col("turns"))
    ends = rows.where(f"n_turns <= (block + 1) * {BLOCK_TURNS}").select(
        "conv_id", F.col("key_a").bitwiseXOR(own_a).alias("node_a"), F.col("key_b").bitwiseXOR(own_b).alias("node_b"))
    return found, ends
