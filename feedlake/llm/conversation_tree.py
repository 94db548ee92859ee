"""The prefix tree of all conversations with totals of every subtree.

Totals go from children to parents by time-forward processing: nodes are sorted from the deepest level up, and each sends its totals to its
parent through a priority queue, where they wait until the parent's turn comes. This runs within subtrees of bounded size side by side, and then over the nodes above them.
"""

from __future__ import annotations

import hashlib
import heapq
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.conversation_prefixes import NODE, cut_into_subtrees, prefix_rows
from feedlake.llm.tables import saved
from feedlake.session import fresh_dir, ship_package

# What a node knows of its subtree.
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
MESSAGE = struct.Struct("<6q")


class SpillingQueue:
    """A priority queue of number tuples that keeps ``held`` of them in memory and the rest in sorted files.

    The files are in ``folder``, which all executors share, and go as soon as they are read.
    """

    def __init__(self, folder: str, held: int):
        self.folder, self.held = folder, held
        self.near: list[tuple] = []
        # The first item of each file, with the file's name and the items after it.
        self.far: list[tuple] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.near, item)
        if len(self.near) > self.held:
            self._spill()

    def _spill(self) -> None:
        files, where = fs.FileSystem.from_uri(self.folder)
        name = f"{where}/{uuid.uuid4().hex}"
        with files.open_output_stream(name, compression=None) as out:
            for item in sorted(self.near):
                out.write(MESSAGE.pack(*item))
        self.near = []
        self._next(name, self._read(files, name))

    @staticmethod
    def _read(files: fs.FileSystem, name: str) -> Iterator[tuple]:
        with files.open_input_stream(name, compression=None, buffer_size=1 << 20) as stored:
            while data := stored.read(MESSAGE.size):
                yield MESSAGE.unpack(data)
        files.delete_file(name)

    def _next(self, name: str, items: Iterator[tuple]) -> None:
        item = next(items, None)
        if item is not None:
            heapq.heappush(self.far, (item, name, items))

    def pop_until(self, last: tuple) -> Iterator[tuple]:
        """Remove and give, in order, all items that begin with ``last`` or sort before it."""
        size = len(last)
        while True:
            from_file = bool(self.far) and (not self.near or self.far[0][0] < self.near[0])
            item = self.far[0][0] if from_file else self.near[0] if self.near else None
            if item is None or item[:size] > last:
                return
            if from_file:
                _, name, items = heapq.heappop(self.far)
                self._next(name, items)
            else:
                heapq.heappop(self.near)
            yield item


def _send_up(folder: str, held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Complete the totals of nodes that come by subtree and, within it, from the deepest level up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, subtree = SpillingQueue(folder, held), None
        for batch in batches:
            names = batch.schema.names
            columns = {name: batch.column(name).to_pylist() for name in names}
            for at, (root, depth, key_a, key_b, parent_a, parent_b) in enumerate(
                zip(*(columns[name] for name in ("root", *NODE, "parent_a", "parent_b")))
            ):
                if root != subtree:
                    queue, subtree = SpillingQueue(folder, held), root
                children, leaves, tokens = (columns[name][at] for name in TOTALS)
                for *_, more_leaves, more_tokens, one in queue.pop_until((-depth, key_a, key_b)):
                    children, leaves, tokens = children + one, leaves + more_leaves, tokens + more_tokens
                leaves = leaves or 1
                for name, total in zip(TOTALS, (children, leaves, tokens)):
                    columns[name][at] = total
                if depth > columns["root_depth"][at]:
                    queue.push((1 - depth, parent_a, parent_b, leaves, tokens, 1))
            yield pa.RecordBatch.from_arrays([pa.array(columns[name], batch.schema.field(name).type) for name in names], names)

    return run


def _ids_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each node, which come sorted; a node with any number of them takes no more memory."""
    schema = pa.schema([(name, pa.int64()) for name in NODE] + [("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, number in zip(*(batch.column(name).to_pylist() for name in (*NODE, "id"))):
            if key == node:
                digest.update(f",{number}".encode())
                continue
            if node is not None:
                done.append(dict(zip(NODE, node), ends_sha256=digest.hexdigest()))
            node, digest = key, hashlib.sha256(str(number).encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(NODE, node), ends_sha256=digest.hexdigest())], schema)


def conversation_tree(
    turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, members: DataFrame, subtree_turns: int = 1_000_000, queue_items: int = 1_000_000
) -> DataFrame:
    """One row per different beginning of a conversation: how many share it, and what lies below it.

    ``members`` has the ids of all conversations in its first column; those without turns belong to the root only. A node is the
    sequence of its first ``depth`` turns by role and text. Returns ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (text bytes that sharing saves there) and
    ``ends_sha256`` (digest of the ids that end there, in order).

    Turns are read as ``prefix_rows`` says. Repeated ids in ``members`` count once; without any there are no rows. A null id is the smallest, and reads as ``None`` in digests.
    At most ``subtree_turns`` turns run through a subtree that one task works on, and its queue keeps ``queue_items`` in memory.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "queues")
    files, where = fs.FileSystem.from_uri(folder)
    files.create_dir(where, recursive=True)

    rows = saved(prefix_rows(turns, id_col, turn_col, role_col, text_col))
    everyone = saved(members.select(F.struct(F.col(members.columns[0]).alias("id")).alias("conv")).distinct())
    lengths, roots = cut_into_subtrees(rows, subtree_turns)

    root_columns = ["root_depth", "root_a", "root_b"]
    in_subtree = F.col("depth") >= F.coalesce("root_depth", F.lit(2**62))
    placed = rows.join(roots, "conv", "left").withColumns({name: F.when(in_subtree, F.col(name)) for name in root_columns})
    nodes = placed.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.first(name).alias(name) for name in ("parent_a", "parent_b", "bytes", *root_columns)]
    )
    top = everyone.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    top = top.select(*[zero.alias(name) for name in (*NODE, "parent_a", "parent_b", "bytes")], "conv", "n_convs", *[F.lit(None).cast("long").alias(name) for name in root_columns])
    nodes = saved(nodes.unionByName(top))

    own = {"n_children": zero, "n_leaves": zero, "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}
    order = [F.col("root"), F.col("depth").desc(), F.col("key_a"), F.col("key_b")]

    def totalled(part: DataFrame) -> DataFrame:
        sorted_nodes = part.repartition("root").sortWithinPartitions(*order)
        return saved(sorted_nodes.mapInArrow(_send_up(folder, queue_items), sorted_nodes.schema))

    plain = nodes.select(*NODE, "parent_a", "parent_b", F.col("root_depth"), F.concat_ws(" ", *root_columns).alias("root"), *[value.alias(name) for name, value in own.items()])
    low = totalled(plain.where("root_depth IS NOT NULL"))
    sent = low.where(F.col("depth") == F.col("root_depth")).groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    sent = sent.agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("tokens"))
    high = plain.where("root_depth IS NULL").join(sent, NODE, "left")
    high = high.withColumns({name: F.col(name) + F.coalesce(more, zero) for name, more in zip(TOTALS, ("children", "leaves", "tokens"))})
    high = totalled(high.withColumn("root_depth", zero).select(*low.columns))

    last = rows.join(lengths, "conv").where("depth = turns").select("conv", *NODE)
    turnless = everyone.join(lengths, "conv", "left_anti").select("conv", *[zero.alias(name) for name in NODE])
    ends = last.unionByName(turnless).select(*NODE, F.col("conv.id").cast("long").alias("id"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "id")
    digests = saved(ends.mapInArrow(_ids_digests, "depth long, key_a long, key_b long, ends_sha256 string"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv.id").alias("parent_conv_id"))
    whole = nodes.join(low.unionByName(high).select(*NODE, *TOTALS), NODE).join(digests, NODE, "left").join(parents, ["depth", "parent_a", "parent_b"], "left")
    return whole.select(
        F.col("conv.id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
