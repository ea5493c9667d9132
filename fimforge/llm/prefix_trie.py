"""The prefix trie of conversations, with totals of every subtree, by parallel tree contraction.

Conversations that start with the same turns share the nodes of those turns, which is what a prompt cache
can reuse.

1. A running exclusive-or of position-wise turn hashes (2 x 64 bits) names every prefix, so nodes come from one
   aggregation and texts are never moved.
2. Every conversation has a fixed random rank. A node belongs to the path of its lowest-ranked member, so the
   nodes of a path follow each other down the trie. Seen from the root, the lowest rank changes only about
   ln(n) times for n conversations, whatever the trie's shape.
3. Contraction alternates two steps. A path on which no unfinished path hangs is a chain of nodes with one child
   each: it is compressed to one node, which is a leaf, and raked into the node on which it hangs.
4. Re-expansion adds up each path from its end, together with what was raked into its nodes. That gives every
   node the total of its subtree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fimforge.llm.grouped_rows import joined_digests
from fimforge.llm.staging import staged

NO_MEMBERS_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
PREFIX = ["depth", "k1", "k2"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, the root included, with the names of the prefix and its parent."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", F.lit(1).alias("kind"), "turn", role.alias("role"),
                          F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role, F.lit(1)).alias("h2"),
                          F.octet_length(text).cast("long").alias("size"))
    roots = conversations.select("conv_id").distinct().selectExpr(
        "conv_id", "0 AS kind", "CAST(NULL AS BIGINT) AS turn", "'' AS role", "0L AS h1", "0L AS h2", "0L AS size")
    by_turn = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "role", "h1", "h2")
    placed = hashed.unionByName(roots).select(
        "*", (F.row_number().over(by_turn) - 1).alias("depth"), F.lead("kind").over(by_turn).isNull().alias("ends"))
    mixed = placed.select("*", *(F.when(F.col("depth") > 0, F.xxhash64("depth", a, b)).otherwise(0).alias(name)
                                 for name, a, b in (("m1", "h1", "h2"), ("m2", "h2", "h1"))))
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return mixed.select("conv_id", "depth", "size", "ends", "m1", "m2", F.bit_xor("m1").over(so_far).alias("k1"),
                        F.bit_xor("m2").over(so_far).alias("k2"))


def _nodes(prefixes: DataFrame) -> DataFrame:
    """The trie's nodes; ``(path, depth)`` names a node, ``(up, depth - 1)`` its parent."""
    ends = joined_digests(prefixes.where("ends").withColumn("member", F.col("conv_id").cast("string")),
                          PREFIX, ["conv_id"], "member", ",")
    nodes = staged(prefixes.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.min(F.struct(F.xxhash64("conv_id"), "conv_id"))["conv_id"].alias("path"),
        F.min("size").alias("size"), F.min(F.col("k1").bitwiseXOR(F.col("m1"))).alias("p1"),
        F.min(F.col("k2").bitwiseXOR(F.col("m2"))).alias("p2")), "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                           F.col("path").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(ends, PREFIX, "left").join(parents, ["depth", "p1", "p2"], "left").drop("k1", "k2", "p1", "p2")
    linked = staged(linked, "trie-links")
    children = linked.where("depth > 0").groupBy(F.col("up").alias("path"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    return staged(linked.join(children, ["path", "depth"], "left").fillna(0, ["n_children"]).withColumns({
        "leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")}), "trie")


def _raked(nodes: DataFrame) -> DataFrame:
    """``(path, depth, leaves, saved)``: what all paths that hang on a node add to it."""
    paths = staged(nodes.groupBy("path").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
        F.min(F.struct("depth", "up")).alias("top")).select(
            "path", "leaves", "saved", F.col("top.up").alias("up"), (F.col("top.depth") - 1).alias("depth")), "paths")
    finished = []
    while not paths.isEmpty():
        above = paths.select(F.col("up").alias("path")).distinct()
        done = staged(paths.join(above, "path", "left_anti"), "raked")
        finished.append(done)
        added = done.groupBy(F.col("up").alias("path")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        paths = staged(paths.join(above, "path", "left_semi").join(added, "path", "left").select(
            "path", (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"), "up", "depth"), "paths")
    if not finished:
        return nodes.select("path", "depth", "leaves", "saved").limit(0)
    return reduce(DataFrame.union, finished).where("depth >= 0").groupBy(F.col("up").alias("path"), "depth").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the textless root included.

    ``turns(conv_id, turn, role, text)`` are taken by turn, null first; ties have one fixed order. Null roles and
    texts read as empty, repeated turns count as turns, other columns are ignored. ``conversations(conv_id)`` adds
    conversations without turns, which are members of the root only. Without any conversation there is no row.

    A node has its smallest member ``conv_id``, its ``depth``, the smallest member of its parent, its number of
    members and children, the childless nodes of its subtree (itself included), ``saved_tokens``, the bytes of last
    texts that all members but the first of each node of the subtree share, and ``ends_sha256``, the digest of the
    members that end here: decimal ids, ascending, joined by commas.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select("conv_id"))
    nodes = _nodes(staged(_prefixes(turns, ids), "prefixes"))
    hung = _raked(nodes).withColumnsRenamed({"leaves": "l", "saved": "s"})
    upwards = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    total = {name: F.sum(F.col(own) + F.coalesce(side, F.lit(0))).over(upwards).alias(name)
             for name, own, side in (("n_leaves", "leaves", "l"), ("saved_tokens", "saved", "s"))}
    return nodes.join(hung, ["path", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        total["n_leaves"], total["saved_tokens"], F.coalesce("sha256", F.lit(NO_MEMBERS_SHA256)).alias("ends_sha256"))
