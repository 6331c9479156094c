"""Resolution of nested agent requests to the root of their chain.

Pointer jumping: every unresolved request points at an ancestor, and each round
replaces that pointer by the ancestor's own pointer, doubling the distance
covered.  A chain of depth d resolves in about log2(d) rounds, each one
equi-join on the ancestor id.  A round in which no request resolves means the
rest lie on, or lead into, a cycle.  Every round's working table is written as
Parquet to a fresh folder under the shared checkpoint folder and read back,
which cuts the lineage (a lost executor recomputes only the last round) and
computes each round once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.functions import count_true, flagged
from scanlens.session import new_work_dir, written_once


def request_parents(scans: DataFrame) -> DataFrame:
    """One row per distinct request with its parent: the smallest non-NULL
    ``parent_request_id`` among its scans, or NULL."""
    return scans.groupBy("request_id").agg(F.min("parent_request_id").alias("parent_id"))


def request_chain_roots(scans: DataFrame) -> DataFrame:
    """Root and depth of every request's chain.

    The root is the first id reached that has no parent or is not a request of
    the log; ``root_in_log`` tells which.  Requests on or leading into a cycle
    get NULL root and depth.  Repeated deliveries change nothing, so the raw log
    will do.
    """
    spark = scans.sparkSession
    work = new_work_dir(spark, "chain-roots")
    rounds = count()

    def materialise(df: DataFrame) -> DataFrame:
        path = f"{work}/round-{next(rounds):03d}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    parents = materialise(request_parents(scans).where(F.col("request_id").isNotNull()))
    # State per request: current ancestor, links followed, and whether the
    # ancestor is final (no parent, or not a request of the log).
    lookup = parents.select(F.col("request_id").alias("anc"), F.col("parent_id").alias("anc_parent"))
    state = (
        parents.join(lookup, parents["parent_id"] == lookup["anc"], "left")
        .select(
            "request_id",
            F.coalesce("parent_id", "request_id").alias("anc"),
            F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
            (F.col("parent_id").isNull() | F.col("anc").isNull() | F.col("anc_parent").isNull()).alias("done"),
        )
    )
    state = materialise(state)
    # Resolved requests never change again: each round writes them once to
    # their own folder, and only the pending ones go round again.
    resolved_parts = [state.where(F.col("done"))]
    pending = state.where(~F.col("done"))
    open_count = pending.count()
    while open_count:
        known = pending
        for part in resolved_parts:
            known = known.unionByName(part)
        hop = known.select(
            F.col("request_id").alias("h_id"),
            F.col("anc").alias("h_anc"),
            F.col("depth").alias("h_depth"),
            F.col("done").alias("h_done"),
        )
        stepped = materialise(
            pending.join(hop, pending["anc"] == hop["h_id"], "left").select(
                "request_id",
                F.coalesce("h_anc", "anc").alias("anc"),
                (F.col("depth") + F.coalesce("h_depth", F.lit(0))).alias("depth"),
                F.coalesce("h_done", F.lit(True)).alias("done"),
            )
        )
        resolved_parts.append(stepped.where(F.col("done")))
        pending = stepped.where(~F.col("done"))
        still_open = pending.count()
        if still_open == open_count:
            break
        open_count = still_open
    state = pending
    for part in resolved_parts:
        state = state.unionByName(part)
    in_log = parents.select(F.col("request_id").alias("root_id"), F.lit(True).alias("in_log"))
    return (
        state.join(in_log, state["anc"] == in_log["root_id"], "left")
        .select(
            "request_id",
            F.when(F.col("done"), F.col("anc")).alias("root_request_id"),
            F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
            F.when(F.col("done"), F.coalesce("in_log", F.lit(False))).alias("root_in_log"),
        )
    )


def chain_depth_profile(scans: DataFrame, roots: DataFrame) -> DataFrame:
    """Scans, flags, credits and requests per depth of the request in its chain
    (0 for a root request; NULL for requests on or leading into a cycle), to see
    how far down nested agent calls the flags sit.  ``roots`` is the output of
    ``request_chain_roots``; the join is on ``request_id``, one row per request
    on that side."""
    joined = scans.select("request_id", "flagged", "credits").join(
        roots.select("request_id", "depth"), "request_id", "left"
    )
    return (
        joined.groupBy("depth")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.count("*").alias("scans"),
            count_true(flagged()).alias("flags"),
            F.sum("credits").alias("credits"),
        )
        .orderBy(F.asc_nulls_last("depth"))
    )


def attack_chains(scans: DataFrame, roots: DataFrame) -> DataFrame:
    """Each chain of nested requests that holds a flagged scan: where the injection
    entered it, whom and what the chain reached, and how many scans came afterwards.

    ``roots`` is the output of ``request_chain_roots``; requests without a root share
    one chain with a NULL root.  The entry is the chain's earliest flagged scan, ties
    by ``scan_id``.  Chains are reduced by aggregates with partial sums per task, and
    their entry times are joined back to the scans, so no chain is ever held together,
    however many scans it has.
    """
    chained = scans.select("scan_id", "request_id", "usage_time", "flagged", "user_name", "source", "credits").join(
        roots.select("request_id", "root_request_id", "depth"), "request_id", "left"
    )
    chained = written_once(chained, "chained-scans")
    event = F.struct("usage_time", "scan_id", "request_id", "depth")
    chains = chained.groupBy("root_request_id").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count("*").alias("scans"),
        count_true(flagged()).alias("flagged_scans"),
        F.count_distinct("user_name").alias("users"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.coalesce(F.sum("credits"), F.lit(0)).cast("decimal(28,9)").alias("credits"),
        F.max("depth").alias("max_depth"),
        F.min(F.when(flagged(), event)).alias("entry"),
        F.max("usage_time").alias("last_activity"),
    )
    chains = written_once(chains.where("flagged_scans > 0"), "attacked-chains")
    entries = chains.select(F.col("root_request_id").alias("root"), F.col("entry.usage_time").alias("entered"))
    same_chain = F.col("root_request_id").eqNullSafe(F.col("root"))
    later = chained.join(entries, same_chain).where(F.col("usage_time") > F.col("entered"))
    later = later.groupBy("root").agg(F.count("*").alias("scans_after"))
    return chains.join(later, same_chain, "left").select(
        "root_request_id",
        "requests",
        "scans",
        "flagged_scans",
        "users",
        "sources",
        "credits",
        "max_depth",
        F.col("entry.request_id").alias("entry_request_id"),
        F.col("entry.depth").alias("entry_depth"),
        F.col("entry.usage_time").alias("entry_time"),
        F.coalesce("scans_after", F.lit(0)).alias("scans_after"),
        "last_activity",
    )


# Reference SQL: a recursive walk up the parents of every request of the log
# registered as the view scan_log; walks longer than 64 links count as cycles.
REQUEST_CHAIN_ROOTS_SQL = """
WITH RECURSIVE p AS (
    SELECT request_id, min(parent_request_id) AS parent_id FROM scan_log
    WHERE request_id IS NOT NULL GROUP BY request_id
), walk(request_id, cur, depth) AS (
    SELECT request_id, request_id, 0 FROM p
    UNION ALL
    SELECT w.request_id, p.parent_id, w.depth + 1
    FROM walk w JOIN p ON p.request_id = w.cur
    WHERE p.parent_id IS NOT NULL AND w.depth < 65
), ends AS (
    SELECT w.request_id, w.cur, w.depth
    FROM walk w LEFT JOIN p ON p.request_id = w.cur
    WHERE p.request_id IS NULL OR p.parent_id IS NULL
)
SELECT p.request_id, e.cur AS root_request_id, e.depth::INTEGER AS depth,
       CASE WHEN e.cur IS NULL THEN NULL ELSE e.cur IN (SELECT request_id FROM p) END AS root_in_log
FROM p LEFT JOIN ends e ON e.request_id = p.request_id
"""

CHAIN_DEPTH_PROFILE_SQL = f"""
WITH scans AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY loaded_at) AS rn FROM scan_log)
    WHERE rn = 1
), roots AS ({REQUEST_CHAIN_ROOTS_SQL})
SELECT depth, count(DISTINCT s.request_id)::BIGINT AS requests, count(*)::BIGINT AS scans,
       count(*) FILTER (WHERE flagged)::BIGINT AS flags, sum(credits)::DECIMAL(28,9) AS credits
FROM scans s LEFT JOIN roots r USING (request_id)
GROUP BY depth
"""

ATTACK_CHAINS_SQL = f"""
WITH scans AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY loaded_at) AS rn FROM scan_log)
    WHERE rn = 1
), roots AS ({REQUEST_CHAIN_ROOTS_SQL}),
c AS (SELECT s.*, root_request_id, depth FROM scans s LEFT JOIN roots r USING (request_id)),
entries AS (
    SELECT * FROM c WHERE flagged
    QUALIFY row_number() OVER (PARTITION BY root_request_id ORDER BY usage_time, scan_id) = 1
)
SELECT c.root_request_id, count(DISTINCT c.request_id)::BIGINT AS requests, count(*)::BIGINT AS scans,
       count(*) FILTER (WHERE c.flagged)::BIGINT AS flagged_scans, count(DISTINCT c.user_name)::BIGINT AS users,
       list_sort(coalesce(list(DISTINCT c.source) FILTER (WHERE c.source IS NOT NULL), [])) AS sources,
       coalesce(sum(c.credits), 0)::DECIMAL(28,9) AS credits, max(c.depth) AS max_depth,
       any_value(e.request_id) AS entry_request_id, any_value(e.depth) AS entry_depth,
       any_value(e.usage_time) AS entry_time,
       count(*) FILTER (WHERE c.usage_time > e.usage_time)::BIGINT AS scans_after, max(c.usage_time) AS last_activity
FROM c JOIN entries e ON e.root_request_id IS NOT DISTINCT FROM c.root_request_id
GROUP BY c.root_request_id
"""
