"""A prefix trie of conversations, with totals rolled up over every subtree.

Conversations that begin with the same turns share their first nodes.  A node
is named by its depth and its smallest conversation.

Totals over subtrees don't climb the trie level by level, as conversations can
be very long.  The forest is split into components of bounded size instead:

1. Every node's weight is the number of turns at or below it.  It shrinks along
   each conversation; where it passes a multiple of ``COMPONENT``, the forest is
   cut.  So no component has more than about that many nodes.
2. A component is decomposed at its centroid, then so are the parts that
   remain.  Each part's total is added to the nodes from the centroid up to
   the component's top.
3. Components form a smaller forest, which is rolled up in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actlens.llm.stored import stored
from actlens.operators.relational import checked_broadcast, with_global_position

COMPONENT = 512
BLOCK_TURNS = 4096
IDS_A_CHUNK = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
TOTALS = ["n_leaves", "saved_tokens"]
NODE = ["conv_id", "depth"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns numbered from 1, with hashes of what was said instead of the texts.

    Columns: conv_id, depth, length (turns of the conversation), two hashes and n_words.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    placed = with_global_position(said, [F.col(c).asc() for c in ("conv_id", "turn", "role", "a", "b")])
    # stored first, so that the join can split a very long conversation
    spans = stored(placed.groupBy("conv_id").agg(F.min("pos").alias("start"), F.count(F.lit(1)).alias("length")), "spans")
    return placed.join(spans, "conv_id").select(
        "conv_id", (F.col("pos") - F.col("start") + 1).alias("depth"), "length", "a", "b", "n_words")


def with_prefix(turns: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, hashes of all turns up to each one.

    They combine block by block, so a long conversation is spread over tasks.
    """
    turns = turns.select("*", F.xxhash64("a", "b", "depth").alias("u"), F.xxhash64("b", "a", "depth").alias("v"),
                         F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block")).drop("a", "b")
    blocks = turns.filter(F.col("length") > BLOCK_TURNS).groupBy("conv_id", "block").agg(
        F.bit_xor("u").alias("u"), F.bit_xor("v").alias("v"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", F.bit_xor("u").over(before).alias("bu"), F.bit_xor("v").over(before).alias("bv"))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    so_far = turns.select("*", F.bit_xor("u").over(inside).alias("iu"), F.bit_xor("v").over(inside).alias("iv"))
    joined = so_far.join(checked_broadcast(blocks), ["conv_id", "block"], "left")
    return joined.select("conv_id", "depth", "length", "n_words",
                         F.col("iu").bitwiseXOR(F.coalesce("bu", F.lit(0))).alias("x"),
                         F.col("iv").bitwiseXOR(F.coalesce("bv", F.lit(0))).alias("y"))


def component_totals(parents: list[int], own: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Totals over every subtree of a tree, by centroid decomposition.

    Nodes come after their parents; the first one is the top.
    """
    leaves, saved = (list(x) for x in zip(*own))
    parts = [list(range(len(own)))]
    while parts:
        nodes = parts.pop()
        if len(nodes) == 1:
            continue
        size = dict.fromkeys(nodes, 1)
        for v in reversed(nodes[1:]):
            size[parents[v]] += size[v]
        centroid = next(v for v in reversed(nodes) if 2 * size[v] >= len(nodes))
        rest, below, branch = [], {}, {}
        for v in nodes:
            if v == centroid:
                continue
            head = v if parents[v] == centroid else branch.get(parents[v])
            if head is None or v == nodes[0]:
                rest.append(v)
            else:
                branch[v] = head
                below.setdefault(head, []).append(v)
        n, s = sum(own[v][0] for v in branch), sum(own[v][1] for v in branch)
        leaves[centroid] += n
        saved[centroid] += s
        n, s, v = n + own[centroid][0], s + own[centroid][1], centroid
        while v != nodes[0]:
            v = parents[v]
            leaves[v] += n
            saved[v] += s
        parts += [rest] * bool(rest) + list(below.values())
    return list(zip(leaves, saved))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Roll up each component; its rows follow each other, parents first."""
    def finished(rows: list[tuple]) -> pa.RecordBatch:
        out, first = [], 0
        for end in range(1, len(rows) + 1):
            if end == len(rows) or rows[end][:2] != rows[first][:2]:
                part = rows[first:end]
                place = {row[2:4]: i for i, row in enumerate(part)}
                totals = component_totals([place.get(row[4:6], 0) for row in part], [row[6:] for row in part])
                out += [row[2:4] + t for row, t in zip(part, totals)]
                first = end
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], NODE + TOTALS)

    held: list[tuple] = []
    for batch in batches:
        held += zip(*(c.to_pylist() for c in batch.columns))
        cut = next((i for i in range(len(held) - 1, 0, -1) if held[i][:2] != held[i - 1][:2]), 0)
        if cut:
            yield finished(held[:cut])
            held = held[cut:]
    if held:
        yield finished(held)


def _same(a: str, b: str) -> Column:
    return (F.col(f"{a}_id") == F.col(f"{b}_id")) & (F.col(f"{a}_depth") == F.col(f"{b}_depth"))


def rolled_up(paths: DataFrame, own: DataFrame, component: int = COMPONENT, size: int | None = None) -> DataFrame:
    """Totals over the subtree of every node: (conv_id, depth, n_leaves, saved_tokens).

    ``paths`` has each conversation's nodes: path (the conversation), the node
    (node_id, node_depth), its parent (parent_id, parent_depth, null at the
    top) and its weight.  ``own`` has the nodes' own values.  ``size`` is the
    weight at which to cut; it grows with every forest of components.
    """
    size = size or component
    part = F.expr(f"weight div {size}")
    top = F.min(F.struct("node_depth", "node_id")).over(Window.partitionBy("path", "part"))
    cut = paths.withColumn("part", part).withColumn("top", top).select(
        *paths.columns, "part", F.col("top.node_id").alias("top_id"), F.col("top.node_depth").alias("top_depth"))
    cut = stored(cut, "components")
    nodes = cut.filter("path = node_id").join(
        own.withColumnsRenamed({"conv_id": "node_id", "depth": "node_depth"}), ["node_id", "node_depth"])
    nodes = stored(nodes.drop("path", "weight"), "component-nodes")
    tops = nodes.filter(_same("node", "top")).select("top_id", "top_depth", "parent_id", "parent_depth")
    totals = stored(nodes.groupBy("top_id", "top_depth", "part").agg(*(F.sum(c).alias(c) for c in TOTALS))
                    .join(tops, ["top_id", "top_depth"]), "component-totals")
    # a component of part 0 is a whole subtree; the others still lack what hangs below them
    hung = totals.filter("part = 0").select("parent_id", "parent_depth", *TOTALS)
    upper = cut.filter("part > 0").filter(_same("node", "top"))
    if not upper.isEmpty():
        above = cut.select("path", F.col("node_depth").alias("parent_depth"), F.col("top_id").alias("above_id"),
                           F.col("top_depth").alias("above_depth"))
        upper = upper.join(above, ["path", "parent_depth"], "left").select(
            "path", "node_id", "node_depth", F.col("above_id").alias("parent_id"),
            F.col("above_depth").alias("parent_depth"), "weight")
        inside = nodes.select(F.col("node_id").alias("parent_id"), F.col("node_depth").alias("parent_depth"), "top_id", "top_depth")
        below = hung.groupBy("parent_id", "parent_depth").agg(*(F.sum(c).alias(c) for c in TOTALS)).join(
            inside, ["parent_id", "parent_depth"])
        values = totals.filter("part > 0").select("top_id", "top_depth", *TOTALS).union(
            below.select("top_id", "top_depth", *TOTALS))
        values = values.groupBy(F.col("top_id").alias("conv_id"), F.col("top_depth").alias("depth")).agg(
            *(F.sum(c).alias(c) for c in TOTALS))
        whole = rolled_up(upper, values.join(
            totals.filter("part > 0").select(F.col("top_id").alias("conv_id"), F.col("top_depth").alias("depth")), NODE),
            component, size * component)
        hung = hung.union(whole.withColumnsRenamed({"conv_id": "top_id", "depth": "top_depth"})
                          .join(tops, ["top_id", "top_depth"]).select("parent_id", "parent_depth", *TOTALS))
    hung = hung.filter("parent_id is not null").groupBy("parent_id", "parent_depth").agg(
        *(F.sum(c).alias(f"hung_{c}") for c in TOTALS))
    hung = hung.withColumnsRenamed({"parent_id": "node_id", "parent_depth": "node_depth"})
    full = nodes.join(hung, ["node_id", "node_depth"], "left").select(
        "top_id", "top_depth", "node_id", "node_depth", "parent_id", "parent_depth",
        *((F.col(c) + F.coalesce(f"hung_{c}", F.lit(0))).alias(c) for c in TOTALS))
    return stored(full.repartition("top_id", "top_depth").sortWithinPartitions("top_id", "top_depth", "node_depth")
                  .mapInArrow(_solve, "conv_id long, depth long, n_leaves long, saved_tokens long"), "subtree-totals")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's chunks of ids, which follow each other, without holding them all."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
            if (conv_id, depth) == node:
                digest.update(b"," + ids.encode())
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the conversations that end at each node, ascending and joined by commas.

    ``ends`` has (conv_id, depth) of the node and ``path``, a conversation.
    """
    chunks = ends.groupBy(*NODE, F.floor(F.col("path") / IDS_A_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("path")).cast("array<string>"), ",").alias("ids"))
    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
            .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, component: int = COMPONENT) -> DataFrame:
    """One row per distinct beginning of conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list more
    conv_ids, which have no turns.  A conversation's turns are ordered by
    ``turn`` (null first), ties by role and a hash of the text, and repeated
    rows are turns of their own.  A null role or text is empty; rows without a
    conv_id are left out.  Without any conversation there is no node.

    Returns conv_id (smallest member), depth (turns; the root has 0),
    parent_conv_id, n_convs (members), n_children, n_leaves (nodes without
    children in the subtree), saved_tokens (words of last turns that the
    subtree's nodes share, once for each member but the first) and ends_sha256
    (of the members that end here).
    """
    turns = stored(with_prefix(numbered_turns(turns)), "conversation-prefixes")
    key = ["depth", "x", "y"]
    nodes = stored(turns.groupBy(*key).agg(
        F.min("conv_id").alias("node_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.max("n_words").alias("n_words")), "prefix-nodes")
    paths = stored(turns.join(nodes.select(*key, "node_id", "weight"), key).select(
        F.col("conv_id").alias("path"), "node_id", F.col("depth").alias("node_depth"), "weight", "length"), "prefix-paths")
    parents = paths.select("path", (F.col("node_depth") + 1).alias("node_depth"), F.col("node_id").alias("parent_id"),
                           F.col("node_depth").alias("parent_depth"))
    linked = stored(paths.join(parents, ["path", "node_depth"], "left").drop("length"), "prefix-paths")
    own_rows = linked.filter("path = node_id")
    children = own_rows.groupBy(F.col("parent_id").alias("conv_id"), F.col("parent_depth").alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    facts = (nodes.select(F.col("node_id").alias("conv_id"), "depth", "n_convs", "n_words")
             .join(own_rows.select(F.col("node_id").alias("conv_id"), F.col("node_depth").alias("depth"), "parent_id"), NODE)
             .join(children, NODE, "left"))
    facts = stored(facts.select(
        *NODE, F.col("parent_id").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens")), "prefix-nodes")
    totals = rolled_up(linked, facts.select(*NODE, *TOTALS), component)

    speaking = turns.filter("depth = 1").select("conv_id")
    ids = speaking
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").filter("conv_id is not null")).distinct()
    members = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    below = totals.filter("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), *(F.sum(c).alias(c) for c in TOTALS))
    root = members.crossJoin(below).select(  # two single rows
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))

    ends = paths.filter("node_depth = length").select(F.col("node_id").alias("conv_id"), F.col("node_depth").alias("depth"), "path")
    silent = ids.join(speaking, "conv_id", "left_anti")
    silent = silent.withColumnRenamed("conv_id", "path").join(F.broadcast(members.select("conv_id")))
    digests = end_digests(ends.union(silent.select("conv_id", F.lit(0).cast("long"), "path")))
    columns = [*NODE, "parent_conv_id", "n_convs", "n_children", *TOTALS]
    found = facts.drop(*TOTALS).join(totals, NODE)
    # the children of the root name it as their parent
    first = F.when(F.col("depth") == 1, F.col("root_id")).otherwise(F.col("parent_conv_id"))
    found = found.join(F.broadcast(members.select(F.col("conv_id").alias("root_id")))).withColumn("parent_conv_id", first)
    return found.select(columns).union(root.select(columns)).join(digests, NODE, "left").select(
        *columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
