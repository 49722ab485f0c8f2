"""Project registry and misspelled project ids.

File names carry a project token.  A token is registered when it equals a
registry ``project_id`` or when following ``project_aliases`` (alias_id ->
project_id) one or more times reaches one.  Aliases can chain, and a chain can
loop back on itself; a loop resolves to nothing.

The registry always beats the files: country and currency come from it, never
from the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetmart.operators.joins import broadcast_if_small, cut_lineage, keep_small

# Hops advanced per round of the alias walk before checking for unfinished
# chains; real chains are one or two hops, so one round (one Spark action)
# usually resolves every alias.  The lineage is cut every few rounds.
HOPS_PER_ROUND = 4
ROUNDS_PER_CHECKPOINT = 4


def resolve_alias_chains(aliases: DataFrame, projects: DataFrame) -> DataFrame:
    """One row per alias: ``alias_id, resolved_id, hops, registered``.

    The walk is a distributed fixpoint: every round joins the chains with the
    alias table a few times, advancing each unfinished chain one hop per join,
    then keeps the state (cutting its lineage every few rounds) and checks
    whether any chain is unfinished.  A chain stops at the first id that is
    not an alias, or when it revisits an alias (a cycle:
    ``resolved_id`` null, ``hops`` = distinct aliases visited).  The number of
    rounds is the longest chain plus one, and it is bounded by the alias
    count because every round either finishes a chain or visits a new alias.
    """
    edges = aliases.select(F.col("alias_id").alias("_src"), F.col("project_id").alias("_dst"))
    state = aliases.select(
        "alias_id",
        F.col("project_id").alias("cur"),
        F.lit(1).alias("hops"),
        F.array(F.col("alias_id")).alias("visited"),
        F.lit(False).alias("done"),
        F.lit(False).alias("cycle"),
    )
    rounds = 0
    kept = []
    while True:
        rounds += 1
        for _ in range(HOPS_PER_ROUND):
            state = _advance(state, edges)
        if rounds % ROUNDS_PER_CHECKPOINT == 0:
            state = cut_lineage(state)
        else:
            state = keep_small(state)
            kept.append(state)
        if state.filter(~F.col("done")).isEmpty():
            break
    ids = projects.select(F.col("project_id").alias("_reg")).distinct()
    resolved = state.select(
        "alias_id",
        F.when(~F.col("cycle"), F.col("cur")).alias("resolved_id"),
        F.when(F.col("cycle"), F.size("visited")).otherwise(F.col("hops")).cast("int").alias("hops"),
    )
    result = keep_small(resolved.join(ids, resolved["resolved_id"] == ids["_reg"], "left")
                        .select("alias_id", "resolved_id", "hops",
                                F.col("_reg").isNotNull().alias("registered")))
    # Materialize the (small) result, then release the walk's intermediate
    # states; should the result be evicted, its lineage recomputes it.
    result.count()
    for df in kept:
        df.unpersist()
    return result


def _advance(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Move every unfinished chain one hop along the alias table."""
    step = state.join(edges, state["cur"] == edges["_src"], "left")
    is_alias = F.col("_src").isNotNull()
    revisit = is_alias & F.array_contains("visited", F.col("cur"))
    advance = ~F.col("done") & is_alias & ~revisit
    return step.select(
        "alias_id",
        F.when(advance, F.col("_dst")).otherwise(F.col("cur")).alias("cur"),
        F.when(advance, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
        F.when(advance, F.array_append("visited", F.col("cur"))).otherwise(F.col("visited"))
        .alias("visited"),
        (F.col("done") | ~advance).alias("done"),
        (F.col("cycle") | (~F.col("done") & revisit)).alias("cycle"),
    )


def project_lookup(projects: DataFrame, aliases: DataFrame) -> DataFrame:
    """Token -> registered project: ``token, project_id, country, currency``.

    Holds every registered id (as its own token) and every alias that resolves
    to a registered id.  Alias ids never equal registered ids, so tokens are
    unique.
    """
    reg = projects.select("project_id", "country", "currency")
    direct = reg.select(F.col("project_id").alias("token"), "project_id", "country", "currency")
    chains = resolve_alias_chains(aliases, projects).filter("registered")
    via_alias = (chains.join(reg, chains["resolved_id"] == reg["project_id"])
                 .select(F.col("alias_id").alias("token"), "project_id", "country", "currency"))
    return keep_small(direct.unionByName(via_alias))


def tag_with_registry(rows: DataFrame, token: str, lookup: DataFrame) -> DataFrame:
    """Inner-join rows to the registry by token: unregistered tokens drop out.

    The lookup is broadcast after a row-count check, so the hot project that
    holds a large share of the rows never concentrates in one shuffle task.
    """
    side = broadcast_if_small(lookup.withColumnRenamed("token", "_token")
                              .withColumnRenamed("project_id", "_resolved_id")
                              .withColumnRenamed("country", "_reg_country")
                              .withColumnRenamed("currency", "_reg_currency"))
    return rows.join(side, rows[token] == side["_token"], "inner").drop("_token")


# ---- reference SQL (DuckDB) -------------------------------------------------

ALIAS_WALK_SQL = """
alias_walk AS (
  WITH RECURSIVE walk(alias_id, cur, hops, visited) AS (
    SELECT alias_id, project_id, 1, [alias_id] FROM project_aliases
    UNION ALL
    SELECT w.alias_id, a.project_id, w.hops + 1, list_append(w.visited, w.cur)
    FROM walk w JOIN project_aliases a ON a.alias_id = w.cur
    WHERE NOT list_contains(w.visited, w.cur)
  )
  SELECT alias_id, arg_max_null(cur, hops) AS cur, max(hops) AS hops,
         arg_max_null(len(visited), hops) AS n_visited
  FROM walk GROUP BY alias_id
),
alias_resolved AS (
  SELECT w.alias_id,
         CASE WHEN a.alias_id IS NULL THEN w.cur END AS resolved_id,
         CAST(CASE WHEN a.alias_id IS NULL THEN w.hops ELSE w.n_visited END AS INTEGER) AS hops
  FROM alias_walk w LEFT JOIN project_aliases a ON a.alias_id = w.cur
),
project_lookup AS (
  SELECT project_id AS token, project_id, country, currency FROM projects
  UNION ALL
  SELECT r.alias_id, p.project_id, p.country, p.currency
  FROM alias_resolved r JOIN projects p ON p.project_id = r.resolved_id
)"""

RESOLVE_ALIAS_CHAINS_SQL = f"""
WITH {ALIAS_WALK_SQL.strip()}
SELECT r.alias_id, r.resolved_id, r.hops,
       (r.resolved_id IS NOT NULL AND r.resolved_id IN (SELECT project_id FROM projects)) AS registered
FROM alias_resolved r
"""
