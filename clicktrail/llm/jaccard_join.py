"""Joins texts whose sets of word n-grams overlap, with prefix trees.

Every text becomes a set of hashed n-grams, and equal sets are one set from
then on. An n-gram that only one set holds can match nothing, so a first pass
finds the n-grams that several sets share, and drops each set with too few of
them. The others are ordered by one global order, rarest n-gram first. Two
sets can only be similar if the starts of their ordered n-grams meet, which
splits the sets into independent families. The sets of a family are stored in
a prefix tree. A search walks it once, shares the overlap of common starts,
and leaves a branch as soon as what remains of it is too short.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clicktrail.llm.text import SPACED, blocks, find_words, hash_runs, span_hasher
from clicktrail.operators.components import connected_components
from clicktrail.sources.storage import shared_dir

NGRAM_WORDS = 5

#: Sets are similar from this share of common n-grams on, in percent.
SIMILAR_PERCENT = 75

#: N-grams that a task of the first pass gathers before it sends them on.
SEND_NGRAMS = 1_000_000

#: Text bytes for each group of the first pass, which bounds a group's memory.
GROUP_BYTES = 6 << 20

#: Sets in a part of a larger family, on average; at most two parts are searched together.
PART_SETS = 1000

#: Sets that one walk through a prefix tree searches for, and the most bytes that marking their n-grams takes.
SEARCH_SETS, SEARCH_BYTES = 256, 32 << 20


def ngram_sets(column: pa.Array, size: int = NGRAM_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text of an Arrow column.

    Words are runs without ASCII white space, A-Z read as a-z. A text with
    fewer words than `size` has all its words as its only n-gram.
    """
    for block in blocks(column):
        words = find_words(block, SPACED)
        hashes = span_hasher(block)(words.starts, words.ends)
        runs = hash_runs(hashes, size)
        for first, end in zip(words.row_starts.tolist(), words.row_starts[1:].tolist()):
            if end - first < size:
                yield hash_runs(hashes[first:end], end - first) if end > first else np.zeros(0, np.uint64)
                continue
            found = np.sort(runs[first : end - size + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]


def _set_key(ngrams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "big", signed=True)


def set_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key) for every row; equal n-gram sets share a key, and a text without words has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_key(s) if len(s) else None) for s in ngram_sets(batch.column(1))]
            sizes, keys = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                names=["doc_id", "n_shingles", "set_key"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles bigint, set_key bigint")


# N-grams travel packed: one row holds those of many sets, as the sets' keys, full sizes and numbers of n-grams in the
# row, and the n-grams in the same order.
_PACKED = "part int, keys binary, sizes binary, counts binary, ngrams binary"
_NAMES = ["part", "keys", "sizes", "counts", "ngrams"]


def _packed(part: np.ndarray, owner: np.ndarray, keys: np.ndarray, sizes: np.ndarray, values: list[np.ndarray]) -> list:
    """Rows of n-grams that are sorted by owner, dealt out by part; `values` are arrays along the n-grams."""
    order = np.argsort(part, kind="stable")
    part, owner, values = part[order], owner[order], [v[order] for v in values]
    edges = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
    counts = np.diff(np.append(edges, len(part))).astype(np.int32)
    bounds = np.flatnonzero(np.concatenate([[True], part[edges][1:] != part[edges][:-1]]))
    rows = []
    for a, b in zip(bounds, np.append(bounds[1:], len(edges))):
        first, end = edges[a], edges[b] if b < len(edges) else len(part)
        held = owner[edges[a:b]]
        arrays = [keys[held], sizes[held], counts[a:b], *(v[first:end] for v in values)]
        rows.append((int(part[first]), *(x.tobytes() for x in arrays)))
    return rows


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Owner number of each n-gram, then keys and sizes of the owners, then the arrays along the n-grams."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
    keys, sizes, counts = join("keys", np.int64), join("sizes", np.int32), join("counts", np.int32)
    return np.repeat(np.arange(len(keys)), counts), keys, sizes, counts, join("ngrams", np.uint64)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=names
    )


def _send_ngrams(docs: DataFrame, parts: int) -> DataFrame:
    """All n-grams of the distinct sets of each task, packed by ranges of the hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        keys: dict[int, None] = {}

        def send() -> pa.RecordBatch:
            sizes = np.array([len(s) for s in waiting], dtype=np.int32)
            ngrams = np.concatenate(waiting)
            part = ((ngrams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            kind = np.uint16 if parts < 1 << 16 else np.int32
            owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            return _batch(_packed(part.astype(kind), owner, np.array(list(keys), np.int64), sizes, [ngrams]), _NAMES)

        total = 0
        for batch in batches:
            for found in ngram_sets(batch.column(0)):
                key = _set_key(found)
                if len(found) and key not in keys:
                    keys[key] = None
                    waiting.append(found)
                    total += len(found)
                if total >= SEND_NGRAMS:
                    yield send()
                    waiting, total = [], 0
                    keys.clear()
        if waiting:
            yield send()

    return docs.select("text").mapInArrow(run, _PACKED)


def _keep_shared(parts: int):
    """A function of one hash range that returns the n-grams held by several sets, packed by set."""

    def run(table: pa.Table) -> pa.Table:
        owner, keys, sizes, counts, ngrams = _unpacked(table)
        # A set comes from every task that met it; its first copy counts.
        _, first = np.unique(keys, return_index=True)
        once = np.zeros(len(keys), dtype=bool)
        once[first] = True
        once = np.repeat(once, counts)
        owner, ngrams = owner[once], ngrams[once]
        order = np.argsort(ngrams, kind="stable")
        ordered = ngrams[order]
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        held = np.diff(np.append(edges, len(ordered)))
        uses = np.empty(len(ngrams), dtype=np.uint32)
        uses[order] = np.repeat(held, held)
        shared = uses > 1
        owner, ngrams, uses = owner[shared], ngrams[shared], uses[shared]
        names = [*_NAMES, "uses"]
        if not len(owner):
            return pa.table({n: pa.array([], pa.int32() if n == "part" else pa.binary()) for n in names})
        to = (keys.view(np.uint64) % np.uint64(parts)).astype(np.int32)[owner]
        return pa.Table.from_batches([_batch(_packed(to, owner, keys, sizes, [ngrams, uses]), names)])

    return run


_SET_ARROW = pa.schema(
    [("set_key", pa.int64()), ("size", pa.int64()), ("ngrams", pa.list_(pa.int64())), ("uses", pa.list_(pa.int64()))]
)


def _whole_sets(percent: int):
    """A function of some sets' shared n-grams that returns the sets with enough of them, rarest n-gram first."""

    def run(table: pa.Table) -> pa.Table:
        owner, keys, sizes, counts, ngrams = _unpacked(table)
        uses = np.frombuffer(b"".join(table.column("uses").to_pylist()), dtype=np.uint32)
        distinct, number, = np.unique(keys, return_inverse=True)
        size = np.zeros(len(distinct), dtype=np.int64)
        size[number] = sizes
        shared = np.bincount(number, weights=counts, minlength=len(distinct)).astype(np.int64)
        good = 100 * shared >= percent * size
        of = number[owner]
        kept = good[of]
        of, ngrams, uses = of[kept], ngrams[kept], uses[kept]
        order = np.lexsort((ngrams, uses, of))
        offsets = pa.array(np.concatenate([[0], np.cumsum(shared[good])]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order].astype(np.int64))) for v in (ngrams.view(np.int64), uses)]
        return pa.table([pa.array(distinct[good]), pa.array(size[good]), *lists], schema=_SET_ARROW)

    return run


def candidate_sets(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(set_key, size, ngrams, uses): the distinct sets of which enough n-grams also occur in other sets.

    `size` counts all n-grams of a set, `ngrams` are the shared ones in the
    global order and `uses` says how many sets hold each.
    """
    session = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(math.ceil(size / GROUP_BYTES), int(session.conf.get("spark.sql.shuffle.partitions")))
    shared = _send_ngrams(docs, parts).groupBy("part").applyInArrow(_keep_shared(parts), f"{_PACKED}, uses binary")
    return shared.groupBy("part").applyInArrow(
        _whole_sets(percent), "set_key bigint, size bigint, ngrams array<bigint>, uses array<bigint>"
    )


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root): sets that may be similar, directly or through others, share a root."""
    spare = F.size("ngrams") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    starts = sets.select("set_key", F.explode(F.slice("ngrams", F.lit(1), spare)).alias("ngram"))
    least = starts.groupBy("ngram").agg(F.min("set_key").alias("least"), F.count("*").alias("n")).where("n > 1")
    return connected_components(
        starts.join(least, "ngram").select(F.col("set_key").alias("a"), F.col("least").alias("b")).where("a <> b")
    )


class PrefixTree:
    """Ordered n-gram sets in a path-compressed prefix tree.

    `sets` are increasing arrays of n-gram numbers, and `sizes` the full sizes
    of the sets, which also count n-grams that no other set holds.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, members: list[int], percent: int):
        self.percent, self.sizes = percent, sizes
        self.root = self._node([(sets[m].tolist(), m) for m in members], sets, 0)

    def _node(self, rows: list[tuple[list[int], int]], sets: list[np.ndarray], depth: int) -> tuple:
        """(n-grams on the way in, sets that end here, children, most n-grams that can follow, smallest full size).

        Children are built from a work list, since a branch can be as deep as a set is long.
        """
        rows.sort()
        made: dict[int, list] = {}
        work, number = [(0, len(rows), depth, -1)], 0
        order = []
        while work:
            low, high, start, parent = work.pop()
            first, last = rows[low][0], rows[high - 1][0]
            end, limit = start, min(len(first), len(last))
            if first[:limit] == last[:limit]:
                end = limit
            else:
                while first[end] == last[end]:
                    end += 1
            here = low
            while here < high and len(rows[here][0]) == end:
                here += 1
            longest = max(len(r[0]) for r in rows[low:high]) - end
            smallest = min(int(self.sizes[r[1]]) for r in rows[low:high])
            node = [sets[rows[low][1]][start:end], [r[1] for r in rows[low:here]], [], longest, smallest]
            made[number] = node
            if parent >= 0:
                made[parent][2].append(node)
            order.append(number)
            at = here
            while at < high:
                gram, to = rows[at][0][end], at + 1
                while to < high and rows[to][0][end] == gram:
                    to += 1
                work.append((at, to, end, number))
                at = to
            number += 1
        return made[0]

    def search(self, held: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched set and a member similar to it, as two arrays.

        `held` has a row for each n-gram number and a column for each searched
        set, with 1 where the set holds the n-gram; `sizes` are the full sizes
        of these sets. One walk serves all of them, and a set leaves it where
        what remains of a branch is too short for it.
        """
        found, share = [], self.percent / (100 + self.percent)
        work = [(self.root, np.arange(len(sizes)), np.zeros(len(sizes), dtype=np.int64))]
        while work:
            (way, ends, children, longest, smallest), who, overlap = work.pop()
            overlap = overlap + _held_of(held, way, who)
            on = overlap + longest >= share * (sizes[who] + smallest) - 1e-6
            if not on.all():
                who, overlap = who[on], overlap[on]
            if not len(who):
                continue
            for member in ends:
                similar = who[100 * overlap >= self.percent * (sizes[who] + int(self.sizes[member]) - overlap)]
                if len(similar):
                    found.append((similar, np.full(len(similar), member)))
            work += [(child, who, overlap) for child in children]
        if not found:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        return tuple(np.concatenate(side) for side in zip(*found))


def _held_of(held: np.ndarray, way: np.ndarray, who: np.ndarray) -> np.ndarray:
    """How many n-grams of `way` each of some columns holds. Bytes are added up while they cannot overflow."""
    total = np.zeros(len(who), dtype=np.int64)
    for at in range(0, len(way), 255):
        rows = held[way[at : at + 255]]
        count = np.add.reduce(rows, axis=0, dtype=np.uint8)
        total += count if len(who) == len(count) else count[who]
    return total


def spanning_links(ngrams: list[np.ndarray], uses: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of places that connect all sets which similar pairs connect.

    Each component's pairs lead from its first set found to each of its others.
    """
    grams, where, number = np.unique(np.concatenate(ngrams), return_index=True, return_inverse=True)
    rank = np.empty(len(grams), dtype=np.int64)
    rank[np.lexsort((grams, np.concatenate(uses)[where]))] = np.arange(len(grams))
    sets = np.split(rank[number], np.cumsum([len(s) for s in ngrams])[:-1])
    most = max(1, min(SEARCH_SETS, SEARCH_BYTES // len(grams)))
    links, left = [], dict.fromkeys(range(len(sets)))
    tree, stored = None, 0

    def similar(searched: list[int]) -> list[tuple[int, int]]:
        """Similar pairs of a searched set and another one that is left."""
        nonlocal tree, stored
        if tree is None or 2 * len(left) < stored:
            tree, stored = PrefixTree(sets, sizes, list(left), percent), len(left)
        held = np.zeros((len(grams), len(searched)), dtype=np.uint8)
        for column, s in enumerate(searched):
            held[sets[s], column] = 1
        columns, members = tree.search(held, sizes[searched])
        return [(searched[c], m) for c, m in zip(columns.tolist(), members.tolist()) if m in left and searched[c] != m]

    together = 1
    while left:
        # Sets without a similar one are searched many at a time; the first that has one starts a component.
        heads = list(islice(left, together))
        pairs = similar(heads)
        matched = {a for a, _ in pairs}
        for s in heads:
            if s not in matched:
                del left[s]
        together = 1 if matched else min(2 * together, most)
        if not matched:
            continue
        head = next(s for s in heads if s in matched)
        del left[head]
        new = {b: None for a, b in pairs if a == head and b in left}
        frontier = []
        while new:
            for s in new:
                del left[s]
            links += [(head, s) for s in new]
            frontier += new
            new = {}
            while frontier and left and not new:
                searched, frontier = frontier[:most], frontier[most:]
                new = {b: None for _, b in similar(searched)}
    return links


def _search(dealt: DataFrame, percent: int) -> DataFrame:
    """(a, b): the pairs of `spanning_links` for the sets of each (root, low, high)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []

        def links() -> pa.RecordBatch:
            keys = [r[0] for r in rows]
            found = spanning_links([r[2] for r in rows], [r[3] for r in rows], np.array([r[1] for r in rows]), percent)
            return pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i, _ in found], pa.int64()), pa.array([keys[j] for _, j in found], pa.int64())],
                names=["a", "b"],
            )

        for batch in batches:
            heads = list(zip(*(batch.column(i).to_pylist() for i in range(5))))
            for row, (root, low, high, key, size) in enumerate(heads):
                if (root, low, high) != group:
                    if len(rows) > 1:
                        yield links()
                    group, rows = (root, low, high), []
                rows.append((key, size, *(batch.column(i)[row].values.to_numpy() for i in (5, 6))))
        if len(rows) > 1:
            yield links()

    return (
        dealt.select("root", "low", "high", "set_key", "size", "ngrams", "uses")
        .repartition("root", "low", "high")
        .sortWithinPartitions("root", "low", "high", "set_key")
        .mapInArrow(run, "a bigint, b bigint")
    )


def _search_parts(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links inside single parts of each family; `members` has the sets to search, as (node, root)."""
    counts = members.groupBy("root").agg(_parts(F.count("*")).alias("parts"))
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    placed = sets.join(members.join(counts, "root"), F.col("set_key") == F.col("node"))
    return _search(placed.withColumns({"low": part, "high": part}), percent)


def _parts(count: Column) -> Column:
    return F.ceil(count / PART_SETS).cast("int")


def _search_across(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each family; `members` is (node, root, label).

    The sets of a family's largest component are already connected, so their
    parts are searched only together with parts of the other sets.
    """
    sizes = members.groupBy("root", "label").agg(F.count("*").alias("n"))
    plan = (
        sizes.groupBy("root")
        .agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("all"))
        .where(F.col("all") > F.col("main.n"))
        .select(
            "root",
            F.col("main.label").alias("main"),
            _parts(F.col("main.n")).alias("main_parts"),
            _parts(F.col("all") - F.col("main.n")).alias("other_parts"),
        )
    )
    is_main, last = F.col("label") == F.col("main"), F.col("main_parts") + F.col("other_parts") - 1
    spread = F.xxhash64("set_key")
    own = F.when(is_main, F.pmod(spread, F.col("main_parts"))).otherwise(
        F.col("main_parts") + F.pmod(spread, F.col("other_parts"))
    )
    dealt = (
        sets.join(members.join(plan, "root"), F.col("set_key") == F.col("node"))
        .withColumn("own", own.cast("int"))
        .withColumn("met", F.explode(F.sequence(F.when(is_main, F.col("main_parts")).otherwise(0), last)))
        .where("own <> met")
        .withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")})
    )
    return _search(dealt, percent)


def _apart(heads: DataFrame) -> DataFrame:
    """The heads of families that have several."""
    return heads.join(heads.groupBy("root").count().where("count > 1").select("root"), "root").select("node", "root")


def similar_links(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(a, b): pairs of sets that connect everything that similar pairs connect, and nothing else.

    A family of many sets is dealt out in parts, so that a task never holds
    more than two of them. Each part is searched on its own first. Then the
    first set of each component found so far stands for it and is searched with
    the others, for as long as that at least halves the components. A large
    group of copies is one component by then. Only families that are still
    apart are searched in pairs of parts, so that no link between components is
    missed.
    """
    families = _families(sets, percent)
    links = _search_parts(sets, families, percent).checkpoint()
    large = families.groupBy("root").count().where(F.col("count") > PART_SETS).select("root")
    members = families.join(large, "root").select("node", "root")
    behind = lambda found: found.select(F.col("b").alias("node"))
    heads = _apart(members.join(behind(links), "node", "left_anti").checkpoint()).checkpoint()
    count, before = heads.count(), None
    while count and (before is None or 2 * count <= before):
        found = _search_parts(sets, heads, percent).checkpoint()
        links = links.unionByName(found)
        heads = _apart(heads.join(behind(found), "node", "left_anti").checkpoint()).checkpoint()
        count, before = heads.count(), count
    if not count:
        return links
    members = members.join(heads.select("root").distinct(), "root")
    labels = connected_components(links).select("node", F.col("root").alias("label"))
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    return links.unionByName(_search_across(sets, labelled.checkpoint(), percent))


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Texts are linked if their sets of five-word n-grams have at least
    `percent` of their union in common; component_id is the smallest doc_id
    that links lead to. A null text or one without words is linked with
    nothing and is its own component. Rows with equal texts are in one
    component, whether or not their ids are equal or null. Sets and n-grams
    are told apart by 64-bit hashes.
    """
    shared_dir(docs.sparkSession)
    sets = candidate_sets(docs, percent).checkpoint()
    roots = connected_components(similar_links(sets, percent))
    keyed = set_keys(docs).checkpoint()
    labelled = keyed.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("label")
    )
    least = labelled.where("label is not null").groupBy("label").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")
    )
    return labelled.join(least.where("n > 1"), "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def join_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates of the whole documents table."""
    return near_duplicates(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
