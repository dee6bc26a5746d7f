"""Identity-merge resolution over the edge table, by pointer jumping.

Each id with exactly one distinct target points to it. Every round replaces a
pointer by the pointer of its target and adds up the hops, so a chain of
length L is resolved in about log2(L) rounds of one distributed join each,
whatever its length; no chain is ever walked row by row or on the driver.

An id with two or more distinct targets stops a walk as ``several_targets``.
A round in which no walk ends proves that every walk still open is caught in
a cycle (a walk with a finite end would end within the current doubling), so
those become ``cycle``. Lineage is cut every round with a reliable checkpoint
in the session's checkpoint folder, so a lost executor recomputes one round,
not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.sources.storage import shared_dir, stored_rows

RESOLVED, SEVERAL, CYCLE = "resolved", "several_targets", "cycle"


def distinct_edges(migrations: DataFrame) -> DataFrame:
    """Distinct (src, dst) merge edges with both ends present."""
    return (
        migrations.where(F.col("from_user_id").isNotNull() & F.col("to_user_id").isNotNull())
        .select(F.col("from_user_id").alias("src"), F.col("to_user_id").alias("dst"))
        .distinct()
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """(src, deg, nxt): distinct targets of each source; nxt is the target when there is one."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"), F.min("dst").alias("nxt"))


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _walk_state(migrations: DataFrame) -> DataFrame:
    """(id, ptr, hops, status) per source id after pointer jumping; status NULL means a cycle.

    For an id whose walk stops at an id with several targets, ptr is that id
    and hops the distance to it; an id with several targets points to its
    smallest target.
    """
    deg = out_degrees(distinct_edges(migrations))
    nodes = deg.select(F.col("src").alias("n"), F.col("deg").alias("n_deg"))
    # Initial state: one step taken from every source id.
    state = deg.join(nodes, deg["nxt"] == nodes["n"], "left").select(
        F.col("src").alias("id"),
        F.col("nxt").alias("ptr"),
        F.lit(1).alias("hops"),
        F.when(F.col("deg") > 1, F.lit(SEVERAL))
        .when(F.col("n").isNull(), F.lit(RESOLVED))
        .when(F.col("n_deg") > 1, F.lit(SEVERAL))
        .otherwise(F.lit(None).cast("string"))
        .alias("status"),
    )
    state = _cut(state)
    while True:
        open_before = state.where(F.col("status").isNull()).count()
        if open_before == 0:
            break
        look = state.select(
            F.col("id").alias("t_id"),
            F.col("ptr").alias("t_ptr"),
            F.col("hops").alias("t_hops"),
            F.col("status").alias("t_status"),
        )
        open_rows = state.where(F.col("status").isNull())
        done_rows = state.where(F.col("status").isNotNull())
        stepped = open_rows.join(look, open_rows["ptr"] == look["t_id"], "inner").select(
            "id",
            F.col("t_ptr").alias("ptr"),
            (F.col("hops") + F.col("t_hops")).alias("hops"),
            F.col("t_status").alias("status"),
        )
        state = _cut(done_rows.unionByName(stepped))
        open_after = state.where(F.col("status").isNull()).count()
        if open_after == open_before:
            break
    return state


def resolve_identities(migrations: DataFrame) -> DataFrame:
    """One row per source id: (user_id, canonical_user_id, hops, status).

    status is 'resolved' (canonical_user_id and hops set), 'several_targets'
    or 'cycle' (both NULL). Repeated edges do not matter.
    """
    state = _walk_state(migrations)
    resolved = F.col("status") == RESOLVED
    return state.select(
        F.col("id").alias("user_id"),
        F.when(resolved, F.col("ptr")).alias("canonical_user_id"),
        F.when(resolved, F.col("hops")).cast("int").alias("hops"),
        F.coalesce(F.col("status"), F.lit(CYCLE)).alias("status"),
    )


def resolve_user_ids(df: DataFrame, identities: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Replaces ids that resolved to a canonical identity; other ids, NULL included, stay.

    The identity table grows with the number of merges, so it is joined, not
    broadcast by hint. It is stored first: Spark then knows its size, and leaves
    the rows of ``df`` where they are if it is small. Otherwise adaptive
    execution splits a hot user's partition.
    """
    mapping = identities.where(F.col("status") == RESOLVED).select(
        F.col("user_id").alias("_id_from"), F.col("canonical_user_id").alias("_id_to")
    )
    mapping = stored_rows(mapping, "resolved_ids")
    joined = df.join(mapping, df[user_col] == mapping["_id_from"], "left")
    return joined.withColumn(user_col, F.coalesce(F.col("_id_to"), F.col(user_col))).drop("_id_from", "_id_to")


def cycle_members(migrations: DataFrame) -> DataFrame:
    """(user_id, cycle_length) for every id from which following edges returns to itself.

    cycle_length is the number of distinct edges inside the id's strongly
    connected component, which is the cycle's length when the component is
    one simple cycle (a self-edge counts as a cycle of length 1).

    Cycles through ids with a single target only are found by pointer
    jumping. Every other cycle passes through an id with several targets (a
    fork); chains between forks are contracted to one edge each, the
    components of that small fork graph are found by coloring, and the ids
    on contracted chains inside a component are marked back with jump
    tables. No step pairs ids with all the ids they reach.
    """
    edges = distinct_edges(migrations)
    state = _walk_state(migrations)
    functional = _functional_cycles(state, out_degrees(edges))
    forked = _forked_cycles(edges, state)
    return functional.unionByName(forked)


def _functional_cycles(state: DataFrame, deg: DataFrame) -> DataFrame:
    """Cycles whose ids all have one target: each is its whole component."""
    single = deg.where(F.col("deg") == 1).select("src", "nxt")
    # Open walks after resolution are exactly the ids bound for such a cycle.
    bound = state.where(F.col("status").isNull()).select("id")
    cyc = _cut(
        bound.join(single, bound["id"] == single["src"]).select(
            "id", F.col("nxt").alias("ptr"), F.col("id").alias("mn")
        )
    )
    n = cyc.count()
    steps = 1
    while steps < max(n, 1) * 2:
        look = cyc.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("mn").alias("t_mn"))
        cyc = _cut(
            cyc.join(look, cyc["ptr"] == look["t_id"]).select(
                "id", F.col("t_ptr").alias("ptr"), F.least("mn", "t_mn").alias("mn")
            )
        )
        steps *= 2
    # After at least n steps every pointer lies on its cycle; the pointers of
    # all walks are exactly the cycle members, and each member's running
    # minimum over n >= cycle length steps is the cycle's smallest id.
    on_cycle = cyc.select(F.col("ptr").alias("id")).distinct()
    members = on_cycle.join(cyc.select("id", "mn"), "id")
    lengths = members.groupBy("mn").agg(F.count(F.lit(1)).alias("cycle_length"))
    return members.join(lengths, "mn").select(
        F.col("id").alias("user_id"), F.col("cycle_length").cast("long").alias("cycle_length")
    )


def _forked_cycles(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Cycles through at least one fork, with their components' inner edge counts."""
    deg = out_degrees(edges)
    forks = deg.where(F.col("deg") > 1).select(F.col("src").alias("g"))
    info = state.join(deg.select(F.col("src").alias("id"), "deg"), "id")
    # Each fork edge g -> t continues to the next fork f after h ids of t's
    # forced walk (h = 0 when t is itself a fork); walks that end without a
    # fork, or in a cycle of their own, cannot return to g.
    nxt_fork = info.where((F.col("deg") > 1) | (F.col("status") == SEVERAL)).select(
        F.col("id").alias("t"),
        F.when(F.col("deg") > 1, F.col("id")).otherwise(F.col("ptr")).alias("f"),
        F.when(F.col("deg") > 1, F.lit(0)).otherwise(F.col("hops")).cast("long").alias("h"),
    )
    chains = _cut(
        edges.join(forks, edges["src"] == forks["g"]).select("g", F.col("dst").alias("t")).join(nxt_fork, "t")
    )
    color = _fork_components(chains.select(F.col("g").alias("a"), F.col("f").alias("b")).distinct())
    # A component is a cycle when some contracted edge stays inside it.
    ends = chains.join(color.select(F.col("node").alias("g"), F.col("color").alias("cg")), "g").join(
        color.select(F.col("node").alias("f"), F.col("color").alias("cf")), "f"
    )
    inside = _cut(ends.where(F.col("cg") == F.col("cf")).select("t", "h", F.col("cg").alias("color")))
    cyclic = inside.select("color").distinct()
    fork_members = color.join(cyclic, "color").select(F.col("node").alias("id"), "color")
    chain_members = _mark_chains(inside.where(F.col("h") > 0), state, deg)
    members = _cut(fork_members.unionByName(chain_members).distinct())
    src_c = members.select(F.col("id").alias("src"), F.col("color").alias("cs"))
    dst_c = members.select(F.col("id").alias("dst"), F.col("color").alias("cd"))
    counts = (
        edges.join(src_c, "src")
        .join(dst_c, "dst")
        .where(F.col("cs") == F.col("cd"))
        .groupBy(F.col("cs").alias("color"))
        .agg(F.count(F.lit(1)).alias("cycle_length"))
    )
    return members.join(counts, "color").select(
        F.col("id").alias("user_id"), F.col("cycle_length").cast("long").alias("cycle_length")
    )


def _fork_components(fedges: DataFrame) -> DataFrame:
    """(node, color) for the strongly connected components of the contracted fork graph.

    Forward-backward coloring: every node takes the smallest id that reaches
    it; a node whose color is its own id is a root, and its component is the
    set of same-colored nodes that reach the root. Each phase settles at
    least the component of the smallest remaining id, and ids that cannot be
    on a cycle (no edge in or out) are settled at once. The color of a
    component is its smallest id.
    """
    edges = _cut(fedges)
    settled = None
    while True:
        has_out = edges.select(F.col("a").alias("node"))
        has_in = edges.select(F.col("b").alias("node"))
        nodes = _cut(has_out.intersect(has_in))
        if nodes.count() == 0:
            break
        edges = _cut(
            edges.join(nodes.withColumnRenamed("node", "a"), "a").join(nodes.withColumnRenamed("node", "b"), "b")
        )
        col = _cut(nodes.select("node", F.col("node").alias("color")))
        while True:
            pushed = edges.join(col.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "color")
            new = _cut(col.unionByName(pushed).groupBy("node").agg(F.min("color").alias("color")))
            changed = new.join(col.withColumnRenamed("color", "old"), "node").where(
                F.col("color") < F.col("old")
            ).count()
            col = new
            if changed == 0:
                break
        found = _cut(col.where(F.col("node") == F.col("color")))
        n_found = found.count()
        while True:
            back = (
                edges.join(found.select(F.col("node").alias("b"), F.col("color").alias("cb")), "b")
                .join(col.select(F.col("node").alias("a"), F.col("color").alias("ca")), "a")
                .where(F.col("ca") == F.col("cb"))
                .select(F.col("a").alias("node"), F.col("ca").alias("color"))
            )
            grown = _cut(found.unionByName(back).distinct())
            n_grown = grown.count()
            found = grown
            if n_grown == n_found:
                break
            n_found = n_grown
        settled = found if settled is None else _cut(settled.unionByName(found))
        gone = found.select("node")
        edges = _cut(
            edges.join(gone.withColumnRenamed("node", "a"), "a", "left_anti").join(
                gone.withColumnRenamed("node", "b"), "b", "left_anti"
            )
        )
    if settled is None:
        return fedges.sparkSession.createDataFrame([], "node long, color long")
    return settled


def _mark_chains(starts: DataFrame, state: DataFrame, deg: DataFrame) -> DataFrame:
    """(id, color) for the h ids of each forced walk that starts at t.

    Jump tables hold the 2**k-th successor of every id whose walk ends at a
    fork. A walk of h ids is split into blocks of 2**k ids by the bits of h,
    and each block is halved level by level, so marking takes about 2*log2(h)
    joins however long the chains are.
    """
    longest = starts.agg(F.max("h")).first()[0]
    if not longest:
        return starts.sparkSession.createDataFrame([], "id long, color long")
    levels = int(longest).bit_length()
    # Ids with one target whose walk stops at a fork step to that target.
    onward = state.where(F.col("status") == SEVERAL).select("id")
    single = deg.where(F.col("deg") == 1)
    step = single.join(onward, single["src"] == onward["id"]).select(F.col("src").alias("v"), F.col("nxt").alias("to"))
    jump = [_cut(step)]
    for _ in range(1, levels):
        j = jump[-1]
        nxt = j.select(F.col("v").alias("mid"), F.col("to").alias("to2"))
        jump.append(_cut(j.join(nxt, j["to"] == nxt["mid"]).select("v", F.col("to2").alias("to"))))
    pending = starts.select(F.col("t").alias("v"), F.col("h").alias("rem"), "color")
    blocks = [None] * levels
    for k in range(levels - 1, -1, -1):
        size = 1 << k
        take = pending.where((F.col("rem").bitwiseAND(F.lit(size))) != 0)
        blocks[k] = take.select("v", "color")
        rest = take.where((F.col("rem").bitwiseAND(F.lit(size - 1))) != 0)
        moved = rest.join(jump[k], "v").select(F.col("to").alias("v"), "rem", "color")
        pending = _cut(pending.where((F.col("rem").bitwiseAND(F.lit(size))) == 0).unionByName(moved))
    level = _cut(blocks[levels - 1].distinct())
    for k in range(levels - 1, 0, -1):
        second = level.join(jump[k - 1], "v").select(F.col("to").alias("v"), "color")
        level = _cut(level.unionByName(second).unionByName(blocks[k - 1]).distinct())
    return level.select(F.col("v").alias("id"), "color")

