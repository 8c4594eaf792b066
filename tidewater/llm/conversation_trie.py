"""How much of logged conversations is shared: the trie of all their beginnings, with savings.

A node is a distinct sequence of first turns.  Conversations are sorted by their
sequences and dealt into shards of bounded size.  Each shard writes its part of
the trie as balanced parentheses: a node opens, its subtree follows, it closes.
The excess of open over closed ones, with the least excess of blocks of 2, 4,
8, .. places, leads from a node to where it closes.  That delimits the subtree,
so leaves are counted as ranks of "()" and savings are differences of running sums.

Only nodes on the paths of a shard's first and last conversation may go on in
other shards.  These spines are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidewater.llm.preorder import add_up, new_nodes, parents
from tidewater.session import written

SHARD_TURNS = 500_000
#: Conversation numbers in one piece of a list that is hashed piece by piece.
PIECE_IDS = 512
_COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODE = f"node long, parent long, depth long, words long, conv_id long, {_COUNTS}, parent_conv_id long, spine boolean"


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each place of ``opens`` the first later place with less excess, by the least excess of blocks."""
    blocks = [excess]
    while len(blocks[-1]) > 1:
        least = blocks[-1]
        blocks.append(np.minimum(least[::2], np.append(least[1::2], least[-1:] if len(least) % 2 else [])))
    at, wanted, found = opens.copy(), excess[opens], np.full(len(opens), -1)
    for level, least in enumerate(blocks):
        right = np.minimum(at + 1, len(least) - 1)
        hit = (found < 0) & (at % 2 == 0) & (right > at) & (least[right] < wanted)
        found[hit] = level
        at = np.where(hit, right, np.where(found < 0, at // 2, at))
    for level in range(len(blocks) - 1, 0, -1):
        inside = found >= level
        left = 2 * at[inside]
        at[inside] = left + (blocks[level - 1][left] >= wanted[inside])
    return at


def _least_between(values: np.ndarray, first: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """The least value of each range, from the minima of ranges of 1, 2, 4, .. values."""
    out, size = np.empty(len(first), values.dtype), 1
    power = np.int64(1) << np.floor(np.log2(upto - first)).astype(np.int64)
    while len(values):
        mine = power == size
        out[mine] = np.minimum(values[first[mine]], values[upto[mine] - size])
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return out


def _shard(paths: pa.Table) -> pa.Table:
    """All nodes of a shard's sorted distinct paths; those on its spines only with what hangs off them."""
    column = lambda name: paths[name].combine_chunks()
    lists = column("path")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    steps, words = lists.flatten().to_numpy(), column("words").flatten().to_numpy()
    new = new_nodes(steps, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    depth = (np.arange(len(steps)) - offsets[row])[new]
    node, words, n = steps[new], words[new], int(new.sum())
    # A path is longer than or different from those before it, so its last element is a node of its own.
    ends = np.cumsum(new)[offsets[1:] - 1] - 1

    opens = 2 * np.arange(n) - depth
    excess = np.full(2 * n, -1)
    excess[opens] = 1
    excess = np.cumsum(excess)
    upto = np.arange(n) + (find_close(excess, opens) - opens + 1) // 2
    below = lambda own: (sums := np.concatenate([[0], np.cumsum(own)]))[upto] - sums[:-1]

    parent = parents(depth)
    spine = np.zeros(n, bool)
    spine[:offsets[1]] = True
    last = np.zeros(depth.max() + 1, int)
    np.maximum.at(last, depth, np.arange(n))
    spine[last[:len(steps) - offsets[-2]]] = True

    convs, least = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    convs[ends], least[ends] = column("n").to_numpy(), column("conv_id").to_numpy()
    convs, least = below(convs), _least_between(least, np.arange(n), upto)
    leaves = below((upto == np.arange(n) + 1) & ~spine)
    saved = below(np.where(spine, 0, (convs - 1) * words))
    inner = np.bincount(parent[~spine], minlength=n)
    hanging = [x.copy() for x in (convs, leaves, saved)]
    branch = np.flatnonzero(spine & (parent >= 0))
    for hangs, x in zip(hanging, (convs, leaves, saved)):
        np.subtract.at(hangs, parent[branch], x[branch])
    convs, leaves, saved = (np.where(spine, h, x) for h, x in zip(hanging, (convs, leaves, saved)))
    own_parent = (parent >= 0) & ~spine[parent]
    return pa.table({
        "node": node, "parent": pa.array(node[parent], mask=parent < 0), "depth": depth, "words": words, "conv_id": least, "n_convs": convs,
        "n_children": inner, "n_leaves": leaves, "saved_tokens": saved, "parent_conv_id": pa.array(least[parent], mask=~own_parent), "spine": spine})


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if batches:
        yield from _shard(pa.Table.from_batches(batches)).to_batches(10_000)


def _merge_spines(parts: pa.Table) -> pa.Table:
    """Whole nodes from the parts that each shard has of its spines."""
    parts = parts.sort_by([("depth", "ascending"), ("node", "ascending")])
    column = lambda name: parts[name].fill_null(0).to_numpy().copy()
    node, depth, convs, children, leaves, saved = map(column, ("node", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    order = np.argsort(node)
    parent = order[np.searchsorted(node[order], column("parent")).clip(max=len(node) - 1)]
    add_up(depth, parent, convs)
    children += np.bincount(parent[depth > 0], minlength=len(node))
    leaves += children == 0
    saved += (convs - 1) * column("words")
    add_up(depth, parent, leaves, saved)
    least = column("conv_id")
    return pa.table({
        "node": node, "parent": parts["parent"], "depth": depth, "words": parts["words"], "conv_id": least, "n_convs": convs, "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved, "parent_conv_id": pa.array(least[parent], mask=depth == 0), "spine": np.ones(len(node), bool)})


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each node's list of conversations, from rows sorted by node and conversation."""
    for batch in batches:
        nodes, ids = batch.column("node").to_numpy(), batch.column("conv_id").to_numpy()
        cuts = np.flatnonzero(np.diff(nodes)) + 1
        for first, upto in zip([0, *cuts], [*cuts, len(nodes)]):
            starts = range(first, upto, PIECE_IDS)
            if len(starts):
                yield pa.RecordBatch.from_pydict({
                    "node": np.full(len(starts), nodes[first]), "first": ids[first:upto:PIECE_IDS],
                    "piece": [",".join(map(str, ids[i:min(i + PIECE_IDS, upto)].tolist())) for i in starts]})


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's pieces, which come sorted; no list is ever whole in memory."""
    now, digest = None, None
    for batch in batches:
        done = {"node": [], "ends_sha256": []}
        for node, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if node == now:
                digest.update(b"," + piece.encode())
                continue
            if digest:
                done["node"].append(now), done["ends_sha256"].append(digest.hexdigest())
            now, digest = node, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_pydict(done, pa.schema([("node", pa.int64()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [now], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; ``conversations`` may
    name (``conv_id``) those without turns.  Members of a node are the
    conversations that begin with it.  Returned are ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``; ``n_convs``, the members; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree, itself included;
    ``saved_tokens``, the words that needn't be repeated if its subtree is stored
    once; and ``ends_sha256``, a digest of the members that end there.

    A null role or text is empty, a null ``turn`` comes first, turns with equal
    numbers follow in a fixed order, and repeated rows are turns of their own.
    Rows without ``conv_id`` are left out.  Without conversations there is no node.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("said"),
        F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("turn", "said")
    placed = said.select("conv_id", "said", "words", F.row_number().over(order).alias("depth"), "turn")
    # Each turn is hashed with its place, so the exclusive or of the hashes depends on their order.
    prefix = F.bit_xor(F.xxhash64("depth", "said")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = placed.select("conv_id", F.struct("depth", prefix.alias("node"), "words").alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    # No longer than the conversation itself.
    paths = (steps.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
             .select("conv_id", F.concat(F.array(F.lit(0).cast("long")), F.col("steps.node")).alias("path"),
                     F.concat(F.array(F.lit(0).cast("long")), F.col("steps.words")).alias("words")))
    paths = written(paths.withColumn("node", F.element_at("path", -1)), "conversation-paths")

    distinct = paths.groupBy("node").agg(F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    shards = 1 + (paths.agg(F.sum(F.size("path"))).first()[0] or 0) // shard_turns
    parts = written(distinct.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(_build, _NODE), "trie-parts")
    # Two paths for each shard.
    spines = written(
        parts.where("spine").groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
        .groupBy(F.lit(0).alias("all")).applyInArrow(lambda table: _merge_spines(table), _NODE), "trie-spines")
    inner = parts.where("not spine")
    known = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("spine_conv_id"))
    attached = inner.where("parent_conv_id is null").join(known, "parent").withColumn("parent_conv_id", F.col("spine_conv_id")).select(inner.columns)
    nodes = inner.where("parent_conv_id is not null").unionByName(attached).unionByName(spines)

    pieces = (paths.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_joined_ids, "node long, first long, piece string"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed_ids, "node long, ends_sha256 string")
    return nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
