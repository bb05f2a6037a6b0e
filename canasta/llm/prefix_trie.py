"""The trie of conversation prefixes: how much of a corpus of conversations is shared, and where.

Every distinct sequence of first turns is a node, known by a 128-bit digest. Nodes are
counted with one aggregate over all turns. What concerns whole subtrees is added up in
shards: maximal subtrees that fit one task, and the few nodes above them last. A shard
numbers its digests without gaps by a minimal perfect hash, keeps each digest in its
slot to tell strangers apart, and holds counts and parents in flat arrays over the
slots; sums then move from parent slot to parent slot, deepest nodes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta.functions.joins import dimension
from canasta.llm.batches import map_batches, mix64
from canasta.session import new_work_dir

# Turns below a node up to which its subtree is one shard (about 200 bytes each while it is added up).
SHARD_TURNS = 1 << 18

WORD = r"[^\x20\x09-\x0D]+"
_NODE = ("high", "low")
_PARENT = ("parent_high", "parent_low")
_EMPTY_SHA256 = hashlib.sha256().hexdigest()


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: each has a slot of its own in ``range(len(digests))``."""

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        rest, base = np.arange(len(high)), 0
        while len(rest):
            # Digests alone in their cell of this level take it; the others go on to the next level.
            cell = self._cell(high[rest], low[rest], len(self.levels), 2 * len(rest))
            alone = np.bincount(cell, minlength=2 * len(rest)) == 1
            self.levels.append((alone, np.cumsum(alone) - 1 + base, len(alone)))
            base += int(alone.sum())
            rest = rest[~alone[cell]]
        self.high, self.low = np.zeros_like(high), np.zeros_like(low)
        slots = self._slots(high, low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _cell(high: np.ndarray, low: np.ndarray, level: int, cells: int) -> np.ndarray:
        mixed = mix64(high.view(np.uint64) + np.uint64(level)) ^ low.view(np.uint64)
        return (mix64(mixed) % np.uint64(cells)).astype(np.int64)

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots, rest = np.full(len(high), -1), np.arange(len(high))
        for level, (alone, rank, cells) in enumerate(self.levels):
            cell = self._cell(high[rest], low[rest], level, cells)
            hit = alone[cell]
            slots[rest[hit]] = rank[cell[hit]]
            rest = rest[~hit]
        return slots

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table doesn't hold."""
        slots = self._slots(high, low)
        found = (slots >= 0) & (self.high[slots] == high) & (self.low[slots] == low) if len(self.high) else slots >= 0
        return np.where(found, slots, -1)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _subtree_sums(nodes: pa.Table) -> pa.Table:
    """``nodes`` with children, leaves and saved words summed over their subtrees, and their parent's conv_id.

    Their own columns ``children``, ``leaves`` and ``saved`` bring what nodes outside add to them.
    """
    high, low, depth = (_column(nodes, name) for name in (*_NODE, "depth"))
    table = SlotTable(high, low)
    slot = table.find(high, low)
    flat = lambda values: (out := np.zeros_like(values), out.__setitem__(slot, values))[0]
    parent = flat(table.find(*(_column(nodes, name) for name in _PARENT)))
    depths, conv = flat(depth), flat(_column(nodes, "conv_id"))
    parent[depths == 0] = -1
    inside = parent >= 0
    children = flat(_column(nodes, "children")) + np.bincount(parent[inside], minlength=len(parent))
    leaves = flat(_column(nodes, "leaves")) + (children == 0)
    saved = flat(_column(nodes, "saved") + (_column(nodes, "n_convs") - 1) * _column(nodes, "words"))
    order = np.argsort(-depths, kind="stable")
    ends = np.flatnonzero(np.diff(depths[order])) + 1
    for level in np.split(order, ends):
        level = level[inside[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pa.array(conv[parent[slot]], mask=~inside[slot])
    result = {"children": children[slot], "leaves": leaves[slot], "saved": saved[slot], "parent_conv_id": above}
    for name, values in result.items():
        nodes = nodes.drop_columns([name]) if name in nodes.column_names else nodes
        nodes = nodes.append_column(name, values if isinstance(values, pa.Array) else pa.array(values))
    return nodes


def _add_up(nodes: DataFrame) -> DataFrame:
    """Subtree sums of all shards. Small shards of one task are added up together."""
    given = nodes.columns
    schema = nodes.drop("children", "leaves", "saved").withColumns(
        {"children": F.expr("0L"), "leaves": F.expr("0L"), "saved": F.expr("0L"), "parent_conv_id": F.expr("cast(null as long)")}
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = batch.column("shard").to_numpy()
            if rows >= SHARD_TURNS:
                # Close the group where a shard ends: at the start of this batch, or at the first change in it.
                same = shard == held[-1].column("shard")[-1].as_py()
                cut = len(same) if same.all() else int(np.argmin(same))
                held.append(batch.slice(0, cut))
                batch = batch.slice(cut)
                if batch.num_rows:
                    yield from _subtree_sums(pa.Table.from_batches(held)).select(schema.names).to_batches()
                    held, rows = [], 0
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
        if held:
            yield from _subtree_sums(pa.Table.from_batches(held)).select(schema.names).to_batches()

    return map_batches(nodes.select(given).repartition("shard").sortWithinPartitions("shard"), run, schema)


def _ends(paths: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of conversations that end there, read in order and never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, conv = (batch.column(name).to_numpy() for name in (*_NODE, "conv_id"))
            cuts = np.flatnonzero((high[1:] != high[:-1]) | (low[1:] != low[:-1])) + 1
            done = []
            for a, b in zip([0, *cuts], [*cuts, len(conv)]):
                ids = ",".join(map(str, conv[a:b].tolist())).encode()
                if node == (high[a], low[a]):
                    digest.update(b"," + ids)
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (high[a], low[a]), hashlib.sha256(ids)
            if done:
                yield _digests(done)
        if node is not None:
            yield _digests([(*node, digest.hexdigest())])

    ends = paths.where("depth = length").select(*_NODE, "conv_id")
    return map_batches(ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id"), run, "high long, low long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    high, low, text = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(text)], names=[*_NODE, "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conversation and prefix of it: its node and parent, the words of the last turn, and the whole ``length``.

    A node's digest is the exclusive or of its turns' hashes, each taken together with the
    turn's place; so it can be carried along in a window, and the parent's is one step back.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.select("conv_id", F.row_number().over(order).cast("long").alias("depth"), "role", "text", "turn")
    half = lambda seed: F.xxhash64(F.lit(seed), "depth", F.length("role"), "role", "text")
    rows = rows.select("conv_id", "depth", half(1).alias("h"), half(2).alias("l"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    rows = rows.select(
        "conv_id", "depth", "words", "h", "l", F.bit_xor("h").over(so_far).alias("high"), F.bit_xor("l").over(so_far).alias("low"),
        F.count("*").over(whole).alias("length"),
    ).select("conv_id", "depth", "length", "words", *_NODE, F.expr("high ^ h").alias("parent_high"), F.expr("low ^ l").alias("parent_low"))
    zero = lambda *names: [F.expr("0L").alias(name) for name in names]
    started = rows.where("depth = 1").select("conv_id", *zero("depth"), "length", *zero("words", *_NODE, *_PARENT))
    silent = conversations.select("conv_id").distinct().join(started, "conv_id", "left_anti")
    return rows.unionByName(started).unionByName(silent.select("conv_id", *zero("depth", "length", "words", *_NODE, *_PARENT)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (conv_id, turn, role, text), the empty one included.

    A node is named by ``conv_id``, the smallest conversation that starts with it, and its
    ``depth``; ``parent_conv_id`` names its parent. ``n_convs`` counts the conversations that
    start with it, ``n_children`` its children and ``n_leaves`` the childless nodes in its
    subtree. ``saved_tokens`` sums, over its subtree, the words of each node's last text times
    the conversations beyond the first that share it. ``ends_sha256`` is the digest of the ids,
    ascending and joined by commas, of the conversations that end there.

    Turns are taken in order of ``turn``, NULL first; equal ones by role, then text, and repeated rows count as
    turns of their own. NULL role or text counts as empty. ``conversations`` (conv_id) may list
    conversations without any turn. Without conversations there are no nodes. Other columns are
    ignored; rows without conv_id are left out.
    """
    spark, work = turns.sparkSession, new_work_dir(turns.sparkSession, "prefix-trie")
    turns = turns.where("conv_id is not null")
    ids = turns if conversations is None else conversations.where("conv_id is not null")
    _paths(turns, ids.select(F.col("conv_id").cast("long"))).write.parquet(f"{work}/paths")
    paths = spark.read.parquet(f"{work}/paths")

    # Nodes with too many turns below them for one task. At each depth there are at most (all turns / shard_turns) of them.
    below = paths.groupBy(*_NODE).agg(F.sum(F.col("length") - F.col("depth") + 1).alias("below"), F.count("*").alias("n"))
    below.where(F.col("below") > shard_turns).select(*_NODE, F.lit(True).alias("top")).write.parquet(f"{work}/top")
    top = spark.read.parquet(f"{work}/top")
    if top.isEmpty():
        marked = paths.withColumn("shard", F.lit(0).cast("long")).withColumn("top", F.lit(None).cast("boolean"))
    else:
        # A node's shard is its highest ancestor that is no top node.
        first = F.min(F.when(F.col("top").isNull(), F.struct("depth", F.xxhash64(*_NODE).alias("shard")))).over(Window.partitionBy("conv_id"))
        marked = paths.join(dimension(top), [*_NODE], "left").withColumn("shard", F.when(F.col("top").isNull(), first["shard"]).otherwise(F.lit(0)))
    same = [F.first(name).alias(name) for name in ("depth", *_PARENT, "words", "shard", "top")]
    zeros = [F.expr("0L").alias(name) for name in ("children", "leaves", "saved")]
    marked.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same).select("*", *zeros).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    _add_up(nodes.where("top is null")).write.parquet(f"{work}/shards")
    shards = spark.read.parquet(f"{work}/shards")
    roots = shards.where("parent_conv_id is null and depth > 0")
    given = roots.groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(
        F.count("*").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    upper = nodes.where("top").drop("children", "leaves", "saved").join(given, [*_NODE], "left").fillna(0, ["children", "leaves", "saved"])
    _add_up(upper.select(nodes.columns)).write.parquet(f"{work}/upper")
    upper = spark.read.parquet(f"{work}/upper")

    names = upper.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("above"))
    lower = shards.join(dimension(names), [*_PARENT], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("above"))))
    return (
        lower.select(upper.columns).unionByName(upper).join(_ends(paths), [*_NODE], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256)).alias("ends_sha256"),
        )
    )
