"""Build a prefix trie over conversation turns to measure the savings from prefix caching.

Each conversation is encoded as a path of turn digests, and the paths are sorted. Adjacent paths are connected by an
edge whose depth is the length of their longest common prefix. Union-find processes the edges in descending order of
depth, and every merge of two components corresponds to a branch node in the trie.

Each partition of the sorted paths can finalize every node except those on its first and last path, which may have
members in adjacent partitions. It contracts its forest to these few open nodes, each holding the aggregates of its
finalized descendants. The same procedure then merges the contracted forests of adjacent partitions until one remains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    isnotnull,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from formlens.llm.arrays import (
    column,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_byte_buffer,
)
from formlens.operators.joins import NARROW_ROW_BYTES, join_lookup
from formlens.operators.ranking import ROW_NUMBER_BITS, with_global_row_number
from formlens.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# One encoded turn in a path: the first half of the SHA-256 of its role and text, followed by its word count.
TURN_DTYPE = np.dtype([("digest", "V16"), ("n_words", ">u4")])

# Each task merges 2 ** MERGE_BITS adjacent contracted forests.
MERGE_BITS = 8
DIGESTS_PER_BATCH = 10_000

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

# Tasks return three kinds of row in one table: finalized nodes, lists of conversations ending at a node, and open
# nodes. ``first`` and ``last`` bound the positions of an open node's conversations in the global sort order.
NODE, ENDS, OPEN = range(3)
_AGGREGATE_COLUMNS = (
    "conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "first",
    "last",
)
_ROW_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("kind", *NODE_COLUMNS, "first", "last")],
        *[(name, pa.binary()) for name in ("path", "key", "parent_key")],
        ("conv_ids", pa.list_(pa.int64())),
    ]
)
_ID_SENTINEL = 2**63


@dataclass
class _BranchNode:
    """A node where paths branch or end, with aggregates over its finalized children and the paths that end there.

    ``start`` is the offset in the turn array of a path through this node. ``waiting`` holds the output rows whose
    reference to this node is not yet resolved.
    """

    start: int
    depth: int
    conv_id: int = _ID_SENTINEL
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    first: int = _ID_SENTINEL
    last: int = -1
    is_open: bool = False
    was_open: bool = False
    waiting: list[dict] = field(default_factory=list)
    ending: list[int] = field(default_factory=list)

    def absorb(self, other: _BranchNode) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.is_open |= other.is_open
        self.was_open |= other.was_open
        self.waiting += other.waiting
        self.ending += other.ending


def common_prefix_lengths(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in turns, of each pair of adjacent paths in a flattened array."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    edge = parent_indices(lcp)
    depth = concat_ranges(0, lcp)
    is_mismatch = (
        turns["digest"][offsets[edge] + depth]
        != turns["digest"][offsets[edge + 1] + depth]
    )
    np.minimum.at(lcp, edge[is_mismatch], depth[is_mismatch])
    return lcp


class _PartialTrie:
    """The part of the trie covering a contiguous range of the sorted paths.

    ``items`` holds conversations and the open nodes of subranges. Unless ``is_whole`` is set, the nodes on the paths
    of the first and last conversation stay open.
    """

    def __init__(self, items: pa.Table, is_whole: bool) -> None:
        items = items.sort_by([("path", "ascending"), ("first", "ascending")])
        data, offsets = to_byte_buffer(items["path"])
        self._turns = data.view(TURN_DTYPE)
        self._offsets = offsets // TURN_DTYPE.itemsize
        self._words_before = lengths_to_offsets(self._turns["n_words"])
        path_spans = self._offsets[:-1].tolist(), np.diff(self._offsets).tolist()
        self._forks = list(
            map(
                _BranchNode,
                *path_spans,
                *[column(items, name).tolist() for name in _AGGREGATE_COLUMNS],
            )
        )
        for node, kind in zip(self._forks, column(items, "kind").tolist()):
            node.was_open, node.ending = kind == OPEN, [node.conv_id] * (kind == ENDS)
        for boundary_idx in (
            column(items, "first").argmin(),
            column(items, "last").argmax(),
        ):
            self._forks[boundary_idx].is_open = not is_whole
        self._finished: list[dict] = []
        self._others: list[dict] = []

    def build(self) -> pa.Table:
        """Merge components in descending order of edge depth and return the NODE, ENDS and OPEN rows."""
        parents = list(range(len(self._forks)))
        subtree_roots = self._forks

        def find(idx: int) -> int:
            while parents[idx] != idx:
                parents[idx] = parents[parents[idx]]
                idx = parents[idx]
            return idx

        depths = common_prefix_lengths(self._turns, self._offsets)
        edge_order = np.argsort(-depths, kind="stable")
        for edge, depth in zip(edge_order.tolist(), depths[edge_order].tolist()):
            left, right = find(edge), find(edge + 1)
            subtree_roots[left], parents[right] = (
                self._ancestor(subtree_roots[left], depth),
                left,
            )
            subtree_roots[left].absorb(self._ancestor(subtree_roots[right], depth))
        self._ancestor(self._ancestor(subtree_roots[0], 0), -1)
        return pa.concat_tables(
            [self._nodes(), pa.Table.from_pylist(self._others, _ROW_SCHEMA)]
        )

    def _ancestor(self, node: _BranchNode, depth: int) -> _BranchNode:
        """Return the ancestor at ``depth``. If ``node`` is deeper, emit it, since no later edge can reach it."""
        if node.depth == depth:
            return node
        path = self._turns[node.start : node.start + node.depth].tobytes()
        key = hashlib.blake2b(path, digest_size=16).digest()
        if node.ending:
            self._others.append(
                {
                    "kind": ENDS,
                    "conv_id": node.ending[0],
                    "depth": node.depth,
                    "conv_ids": node.ending,
                }
            )
            node.waiting.append(self._others[-1])
        for row in node.waiting:
            row |= (
                {"parent_key": key}
                if node.is_open
                else {"parent_conv_id": node.conv_id}
            )

        row = {name: getattr(node, name) for name in _AGGREGATE_COLUMNS}
        if node.is_open:
            if node.n_convs:
                self._others.append(row | {"kind": OPEN, "path": path})
            return _BranchNode(node.start, depth, is_open=True)
        n_leaves = max(node.n_leaves, 1)
        row |= {
            "kind": NODE,
            "n_leaves": n_leaves,
            "key": key if node.was_open else None,
        }
        row["stem"] = node.start, node.depth, depth
        self._finished.append(row)
        saved_tokens = node.saved_tokens + (node.n_convs - 1) * int(
            self._words(node.start, max(depth, 0), node.depth)
        )
        aggregates = (
            node.conv_id,
            node.n_convs,
            1,
            n_leaves,
            saved_tokens,
            node.first,
            node.last,
        )
        return _BranchNode(node.start, depth, *aggregates, waiting=[row])

    def _words(
        self,
        start: int | np.ndarray,
        from_depth: int | np.ndarray,
        to_depth: int | np.ndarray,
    ) -> np.ndarray:
        """Count the words in a path's turns between two depths."""
        return (
            self._words_before[start + to_depth]
            - self._words_before[start + from_depth]
        )

    def _nodes(self) -> pa.Table:
        """Expand each finalized node into itself and the chain of single-child ancestors with the same members."""
        start, max_depth, parent_depth = (
            np.array([row["stem"] for row in self._finished], np.int64).reshape(-1, 3).T
        )
        branch = parent_indices(max_depth - parent_depth)
        height = concat_ranges(0, max_depth - parent_depth)
        nodes = pa.Table.from_pylist(self._finished, _ROW_SCHEMA).take(branch)
        depth = max_depth[branch] - height
        n_words = self._words(
            start[branch], np.maximum(depth - 1, 0), max_depth[branch]
        )
        is_chain_head = pa.array(depth == parent_depth[branch] + 1)
        is_branch = pa.array(height == 0)
        overrides = {
            "depth": depth,
            "parent_conv_id": pc.if_else(
                is_chain_head, nodes["parent_conv_id"], nodes["conv_id"]
            ),
            "parent_key": pc.if_else(is_chain_head, nodes["parent_key"], None),
            "key": pc.if_else(is_branch, nodes["key"], None),
            "n_children": pc.if_else(is_branch, nodes["n_children"], 1),
            "saved_tokens": column(nodes, "saved_tokens")
            + (column(nodes, "n_convs") - 1) * n_words,
        }
        return pa.table(
            {name: overrides.get(name, nodes[name]) for name in _ROW_SCHEMA.names},
            _ROW_SCHEMA,
        )


def _build_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a partition's trie from sorted conversations, carrying open nodes over from batch to batch."""
    open_nodes = _ROW_SCHEMA.empty_table()
    for batch in filter(len, batches):
        items = pa.concat_tables(
            [open_nodes, pa.Table.from_batches([batch])], promote_options="permissive"
        )
        rows = _PartialTrie(items, is_whole=False).build()
        open_nodes = rows.filter(column(rows, "kind") == OPEN)
        yield from rows.filter(column(rows, "kind") != OPEN).to_batches()
    yield from open_nodes.to_batches()


def _merge_forests(rows: DataFrame, n_bits: int, is_whole: bool) -> DataFrame:
    """Merge the open nodes within each group of 2 ** ``n_bits`` consecutive partitions."""

    def merge(items: pa.Table) -> pa.Table:
        return _PartialTrie(items, is_whole).build()

    grouped = rows.where(col("kind") == OPEN).groupBy(
        shiftright(shiftright("first", ROW_NUMBER_BITS), n_bits)
    )
    return checkpoint(grouped.applyInArrow(merge, from_arrow_schema(_ROW_SCHEMA)))


def _steps(turns: DataFrame) -> DataFrame:
    """Return each turn's conv_id, role and text, plus a sortable ``step`` struct of its number and path encoding."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = F.left(sha2(concat_ws(":", octet_length(role), role, text), 256), lit(32))
    packed = unhex(
        concat(digest, lpad(F.hex(regexp_count(text, lit(WORD_PATTERN))), 8, "0"))
    )
    step = struct("turn", packed.alias("packed"))
    return turns.select(
        col("conv_id").cast("long"),
        role.alias("role"),
        text.alias("text"),
        step.alias("step"),
    )


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Build the encoded ``path`` for each ``conv_id`` without shuffling the text."""
    steps = _steps(turns).select("conv_id", "step")
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    sorted_steps = sort_array(collect_list("step"))["packed"].cast("array<string>")
    path = array_join(sorted_steps, "").cast("binary")
    return steps.where(isnotnull("conv_id")).groupBy("conv_id").agg(path.alias("path"))


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by smallest member ``conv_id`` and ``depth``, which also identify their last turn.

    ``nodes`` also has parent_conv_id (null for the root), n_convs, n_children, n_leaves and saved_tokens: the number
    of words in the node and its descendants that need no reprocessing because an earlier member shares them. ``ends``
    lists the ``conv_ids`` that end at each node in ascending order. Long lists are split across non-overlapping rows.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of (role, text) turns, under a root with no text.

    ``turns`` has conv_id, turn, role and text. IDs in ``conversations`` are members of the root even if they have no
    turns. Each conversation is encoded as one row of 20 bytes per turn. Duplicate conversations and shared prefixes
    may span any number of tasks.

    Rows with a null conv_id are dropped. A null role or text is treated as empty. A null turn sorts first, ties on
    ``turn`` are broken by digest, and a duplicate row counts as an additional turn. Other columns are ignored. If
    there are no conversations, the trie has no nodes, not even a root.
    """
    sorted_paths = (
        _build_conversation_paths(turns, conversations)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    initial_values = {
        "kind": ENDS,
        "n_convs": 1,
        "n_children": 0,
        "n_leaves": 0,
        "saved_tokens": 0,
    }
    items = sorted_paths.withColumn("first", monotonically_increasing_id()).withColumns(
        {
            "last": col("first"),
            **{name: lit(value).cast("long") for name, value in initial_values.items()},
        }
    )
    levels = [
        checkpoint(items.mapInArrow(_build_partition, from_arrow_schema(_ROW_SCHEMA)))
    ]
    partition_bits = max(1, levels[0].rdd.getNumPartitions() - 1).bit_length()
    for n_bits in range(MERGE_BITS, partition_bits + MERGE_BITS, MERGE_BITS):
        levels.append(
            _merge_forests(levels[-1], n_bits, is_whole=n_bits >= partition_bits)
        )

    # Resolve parent IDs for rows emitted while their parent was open. Only nodes on batch boundaries were left open.
    rows = reduce(DataFrame.union, levels)
    boundary_nodes = rows.where(isnotnull("key"))
    parent_lookup = boundary_nodes.select(
        col("key").alias("parent_key"), col("conv_id").alias("late_name")
    )
    rows = join_lookup(
        rows,
        parent_lookup,
        "parent_key",
        2 * NARROW_ROW_BYTES * boundary_nodes.count(),
        ["conv_id"],
    )
    rows = rows.withColumn("parent_conv_id", coalesce("parent_conv_id", "late_name"))
    ends = rows.where(col("kind") == ENDS).select(
        col("parent_conv_id").alias("conv_id"), "depth", "conv_ids"
    )
    return PrefixTrie(rows.where(col("kind") == NODE).select(*NODE_COLUMNS), ends)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the last turn's ``role`` and ``text`` to each node of a trie built from ``turns`` (null for the root).

    Each shared prefix is then stored once, and a conversation can be reconstructed by following parent links from its
    terminal node. Nulls, ties and duplicates are handled as in ``build_prefix_trie``. Turns are numbered using range
    partitioning, so the text of a long conversation is distributed across many tasks.
    """
    sort_keys = col("conv_id"), col("step")
    numbered, _ = with_global_row_number(
        _steps(turns).where(isnotnull("conv_id")), sort_keys, "position"
    )
    starts = checkpoint(
        numbered.groupBy("conv_id").agg(F.min("position").alias("start"))
    )
    numbered = join_lookup(
        numbered, starts, "conv_id", NARROW_ROW_BYTES * starts.count(), ["position"]
    )
    turn_texts = numbered.select(
        "conv_id", (col("position") - col("start") + 1).alias("depth"), "role", "text"
    )
    return nodes.drop("role", "text").join(
        turn_texts.hint("merge"), ["conv_id", "depth"], "left"
    )


# --- Job entry points ---


def _hash_id_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash each node's consecutive chunks of IDs, retaining only the digest."""

    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), chunks in groupby(
            rows, lambda row: (row["conv_id"], row["depth"])
        ):
            digest = hashlib.sha256(next(chunks)["listed"].encode())
            for chunk in chunks:
                digest.update(f",{chunk['listed']}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    digest_rows = iter_digests()
    while batch_rows := list(islice(digest_rows, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def nodes_with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the ascending, comma-separated IDs that end at each node."""
    node_keys = ["conv_id", "depth"]
    digests = (
        trie.ends.repartition(*node_keys)
        .sortWithinPartitions(*node_keys, col("conv_ids")[0])
        .select(
            *node_keys,
            array_join(col("conv_ids").cast("array<string>"), ",").alias("listed"),
        )
        .mapInArrow(_hash_id_lists, "conv_id long, depth long, ends_sha256 string")
    )
    return trie.nodes.join(digests.hint("merge"), node_keys, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def conversation_prefixes(spark: SparkSession, data: str) -> DataFrame:
    """Return the conversation prefix trie with each node's member count, leaf count and words saved by caching."""
    return nodes_with_end_digests(
        build_prefix_trie(spark.read.parquet(f"{data}/conversations.parquet"))
    )


def conversation_tree(spark: SparkSession, data: str) -> DataFrame:
    """Return the conversations as a single tree of turns and their text, with shared prefixes deduplicated."""
    turns = spark.read.parquet(f"{data}/conversations.parquet")
    return with_last_turns(build_prefix_trie(turns).nodes, turns)
