"""The prefix trie of all conversations, with sums over every subtree.

Each conversation is read once, in order, and every prefix of it gets a digest
that names its node. Sums over subtrees are then rolled up by bands of HEIGHT
levels: a node's figures go to its ancestors within its band only, the totals
of the bands' top nodes are rolled up among themselves in the same way, and each
of these totals goes to the ancestors in the band above. So a node is copied at
most HEIGHT times, and the number of rounds grows with the logarithm of the
depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Levels in a band.
HEIGHT = 16

_ROOT = hashlib.sha256(b"").digest()[:16]
_SUMS = ("n_leaves", "saved_tokens", "n_children")


def _steps(depth: int, height: int) -> Iterator[int]:
    """The powers of `height`, from 1 on, that this depth is a multiple of."""
    step = 1
    while depth % step == 0:
        yield step
        step *= height


def prefixes(turns: DataFrame, conversations: DataFrame, height: int = HEIGHT) -> DataFrame:
    """(conv_id, depth, node, paths, words, ends): a row for every prefix of each conversation, the empty one included.

    paths[k] lists the nodes above at multiples of height ** k, from the last
    multiple of height ** (k + 1) on; it exists where the depth is a multiple
    of height ** k itself. `ends` marks the whole conversation.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "position", "role", "text"]
    opening = conversations.select("conv_id").distinct().selectExpr("conv_id", "null position", "null role", "null text", "false turn")
    rows = (
        turns.select(*columns)
        .withColumn("turn", F.lit(True))
        .unionByName(opening)
        .withColumn("words", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint"))
        .withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "position", "role", "text")
        .select("conv_id", "turn", "role", "text", "words")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running, above, out = None, None, None, []
        for batch in batches:
            for conv, turn, role, text, words in zip(*(c.to_pylist() for c in batch.columns)):
                if last is not None:
                    out.append((*last, not turn))
                if not turn:
                    running, depth, above = hashlib.sha256(), 0, {}
                    last = (conv, 0, _ROOT, [], 0)
                    continue
                for part in (role.encode(), text.encode()):
                    running.update(b"%d:" % len(part) + part)
                depth += 1
                node, steps = running.digest()[:16], list(_steps(depth, height))
                last = (conv, depth, node, [list(above.setdefault(step, [_ROOT])) for step in steps], words)
                for step in steps:
                    above[step] = [node] if depth % (step * height) == 0 else [*above[step], node]
            yield _prefix_rows(out, batch.schema.field(0).type)
            out = []
        if last is not None:
            yield _prefix_rows([(*last, True)], batch.schema.field(0).type)

    schema = f"conv_id {kind}, depth bigint, node binary, paths array<array<binary>>, words bigint, ends boolean"
    return rows.mapInArrow(run, schema)


def _prefix_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.binary(), pa.list_(pa.list_(pa.binary())), pa.int64(), pa.bool_()]
    columns = list(zip(*rows)) or [()] * len(types)
    names = ["conv_id", "depth", "node", "paths", "words", "ends"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _add_up(rows: DataFrame) -> DataFrame:
    """One row per node: its sums, and its depth and paths from the row that has them."""
    return rows.groupBy("node").agg(
        F.max("depth").alias("depth"), F.first("paths", ignorenulls=True).alias("paths"), *[F.sum(c).alias(c) for c in _SUMS]
    )


def roll_up(nodes: DataFrame, deepest: int, height: int = HEIGHT, level: int = 0) -> DataFrame:
    """`nodes` (node, depth, paths and the summed columns) with sums over whole subtrees.

    n_children comes out as the number of children at level 0.
    """
    span = height ** (level + 1)
    path = F.get("paths", F.lit(level))
    banded = deepest >= span
    if banded:
        tops = F.col("depth") % span == 0
        parts = nodes.select(
            F.when(tops, F.col("node")).otherwise(F.get(path, F.lit(0))).alias("node"),
            F.when(tops, F.col("depth")).alias("depth"),
            F.when(tops, F.col("paths")).alias("paths"),
            *_SUMS,
        )
        nodes = nodes.where(~tops).unionByName(roll_up(_add_up(parts), deepest, height, level + 1))

    def share(node: Column, place: Column) -> Column:
        child = (place == F.size(path) - 1).cast("bigint") if level == 0 else F.lit(0).cast("bigint")
        # The top node of a band has its total already.
        open_to = F.lit(1) if not banded else (place > 0).cast("bigint")
        return F.struct(
            node.alias("node"),
            F.lit(None).cast("bigint").alias("depth"),
            F.lit(None).cast("array<array<binary>>").alias("paths"),
            (F.col("n_leaves") * open_to).alias("n_leaves"),
            (F.col("saved_tokens") * open_to).alias("saved_tokens"),
            child.alias("n_children"),
        )

    own = F.struct("node", "depth", "paths", "n_leaves", "saved_tokens", F.lit(0).cast("bigint").alias("n_children"))
    receives = F.when(F.size(path) > 0, F.concat(F.array(own), F.transform(path, share))).otherwise(F.array(own))
    return _add_up(nodes.select(F.inline(receives)))


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the ids of all conversations that end at a node, read in order as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            done = []
            for node, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if node != at:
                    if at is not None:
                        done.append((at, running.hexdigest()))
                    at, running = node, hashlib.sha256(conv.encode())
                else:
                    running.update(b"," + conv.encode())
            yield rows(done)
        if at is not None:
            yield rows([(at, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        nodes, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.select("node", F.col("conv_id").cast("string")).mapInArrow(run, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame, height: int = HEIGHT) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one down to whole conversations.

    `turns` has conv_id, position, role and text; `conversations` lists each
    conv_id once or more, those without turns included. Turns of a conversation
    are taken by position (null first), then role and text; null roles and
    texts read as empty. Other columns are ignored. Every conv_id of `turns`
    must be in `conversations`, and ids must not be null.

    Returns conv_id (the smallest member), depth, parent_conv_id (that of the
    parent, null for the root), n_convs (members), n_children, n_leaves
    (childless nodes of the subtree), saved_tokens (words that caching the
    nodes of the subtree would save: a node's last text once for every member
    but the first) and ends_sha256 (of the ids, ascending and joined by commas,
    of the members with no further turn). No conversations, no rows.
    """
    rows = prefixes(turns, conversations, height).checkpoint()
    members = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.first("paths").alias("paths"),
        F.max("words").alias("words"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
    ).checkpoint()
    deepest = members.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    figures = members.select(
        "node",
        "depth",
        "paths",
        (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.lit(0).cast("bigint").alias("n_children"),
    )
    totals = roll_up(figures, deepest, height).select("node", *_SUMS)
    path = F.get("paths", F.lit(0))
    parents = members.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        members.select("node", "conv_id", "depth", "n_convs", F.get(path, F.size(path) - 1).alias("parent"))
        .join(parents, "parent", "left")
        .join(totals, "node")
        .join(_end_digests(rows.where("ends")), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
