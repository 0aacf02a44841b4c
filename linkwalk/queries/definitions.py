"""Common table expressions, in DuckDB's dialect, that the SQL beside the queries builds on."""

#: The rows of ``edges`` that count, and the directed graph ``arcs`` and ``nodes`` made from them.
VALID_EDGES_CTE = """
sightings AS (
    SELECT src, dst, coalesce(weight, 1) AS weight, seen_at FROM edges
    WHERE src IS NOT NULL AND dst IS NOT NULL
      AND (weight IS NULL OR (isfinite(weight) AND weight >= 0)))"""
LINK_GRAPH_CTE = f"""{VALID_EDGES_CTE},
arcs AS (SELECT src, dst, sum(weight) AS weight, count(*) AS n_rows FROM sightings GROUP BY ALL),
nodes AS (SELECT id FROM vertices UNION SELECT src FROM arcs UNION SELECT dst FROM arcs)"""

#: The rows of ``games`` that count, their unordered ``pairs``, and those as ``arcs`` and ``nodes``.
MATCHES_CTE = """
matches AS (
    SELECT home, away, coalesce(weight, 1) AS weight FROM games
    WHERE home IS NOT NULL AND away IS NOT NULL
      AND (weight IS NULL OR (isfinite(weight) AND weight >= 0)))"""
PAIRS_AS_ARCS_CTE = """
arcs AS (SELECT * FROM pairs UNION ALL SELECT dst, src, weight FROM pairs WHERE src <> dst),
nodes AS (SELECT DISTINCT src AS id FROM arcs)"""
LEAGUE_GRAPH_CTE = f"""{MATCHES_CTE},
pairs AS (
    SELECT least(home, away) AS src, greatest(home, away) AS dst, sum(weight) AS weight
    FROM matches GROUP BY ALL),{PAIRS_AS_ARCS_CTE}"""

#: After ``LEAGUE_GRAPH``: every team, idle or not, with its number in key order.
TEAM_IDS_CTE = """
numbers AS (
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS id
    FROM (SELECT label FROM teams UNION SELECT id FROM nodes))"""

#: After any ``arcs``: what is left when sinks are dropped once.
PRUNED_GRAPH_CTE = """
kept_nodes AS (SELECT DISTINCT src AS id FROM arcs),
kept_arcs AS (SELECT * FROM arcs WHERE dst IN (SELECT id FROM kept_nodes))"""

#: One score per sheet, edition and id.
SHEETS_CTE = """
sheets AS (
    SELECT sheet, edition, id, sum(score) AS score FROM score_sheets
    WHERE isfinite(score) AND score >= 0 GROUP BY ALL)"""

#: The change that wins for each pair.
LATEST_CHANGES_CTE = """
winners AS (
    SELECT src, dst, op = 'upsert' AS live, change_id,
           CASE WHEN op = 'upsert' THEN coalesce(c.weight, 1) END AS weight
    FROM edge_changes c
    WHERE src IS NOT NULL AND dst IS NOT NULL AND (op = 'delete' OR op = 'upsert'
          AND (c.weight IS NULL OR (isfinite(c.weight) AND c.weight >= 0)))
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""


def build_degrees_cte(nodes: str = "nodes", arcs: str = "arcs") -> str:
    """``degrees``: each vertex's degrees and weights in both directions."""
    return f"""
degrees AS (
    SELECT id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
           coalesce(i.total, 0) AS in_weight, coalesce(o.total, 0) AS out_weight
    FROM {nodes}
    LEFT JOIN (SELECT dst AS id, count(*) AS n, sum(weight) AS total FROM {arcs} GROUP BY 1) i
        USING (id)
    LEFT JOIN (SELECT src AS id, count(*) AS n, sum(weight) AS total FROM {arcs} GROUP BY 1) o
        USING (id))"""


def build_ranking_cte(nodes: str = "nodes", arcs: str = "arcs") -> str:
    """``degrees`` and ``ranking``: link rank with the default parameters. Needs WITH RECURSIVE."""
    return f"""{build_degrees_cte(nodes, arcs)},
chances AS MATERIALIZED (
    SELECT src, dst, weight / out_weight AS p FROM {arcs} JOIN degrees ON id = src
    WHERE out_weight > 0),
walk(step, id, dangling, score, moving) AS (
    SELECT 0, id, out_weight = 0, 1e0 / count(*) OVER (), true FROM degrees
    UNION ALL
    SELECT step + 1, id, dangling, next, bool_or(abs(next - score) > 1e-8 + 1e-5 * score) OVER ()
    FROM (
        SELECT step, id, dangling, score, 85e-2 * coalesce(inflow, 0)
               + (85e-2 * sum(score * dangling::INT) OVER () + 15e-2) / count(*) OVER () AS next
        FROM walk
        LEFT JOIN (
            SELECT dst AS id, sum(score * p) AS inflow FROM walk JOIN chances ON src = walk.id
            GROUP BY dst) USING (id)
        WHERE moving AND step < 1000)),
ranking AS (
    SELECT id, score, step AS iterations, NOT moving AS converged FROM walk
    WHERE NOT moving OR step = 1000)"""


def build_gini_cte(table: str, groups: str) -> str:
    """``inequality``: count, total, greatest value and Gini coefficient of ``score`` per group."""
    return f"""
inequality AS (
    SELECT * EXCLUDE (raw), CASE WHEN raw < 1e-12 THEN 0 ELSE raw END AS gini
    FROM (
        SELECT {groups}, n, sum(score) AS total, max(score) AS top,
               sum((2 * place - n - 1) * score) / nullif(n * sum(score), 0) AS raw
        FROM (
            SELECT *, count(*) OVER (PARTITION BY {groups}) AS n,
                   row_number() OVER (PARTITION BY {groups} ORDER BY score) AS place
            FROM {table})
        GROUP BY {groups}, n))"""


def nine_significant_digits_sql(value: str) -> str:
    """A value cut to nine significant digits."""
    return f"printf('%.8e', {value})::DOUBLE"
