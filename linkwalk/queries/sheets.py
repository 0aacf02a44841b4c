"""Queries over externally supplied page scores, keyed by sheet and edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.operators import inequality, report, scores
from linkwalk.queries.definitions import SHEETS_CTE, build_gini_cte
from linkwalk.runtime.lineage import checkpoint
from linkwalk.sources.tables import read_table

EDITION_KEYS = ["sheet", "edition"]


def _editions(spark: SparkSession, folder: str) -> DataFrame:
    return scores.merge_scores(read_table(spark, folder, "score_sheets"), EDITION_KEYS)


def _shift_to_next_edition(editions: DataFrame) -> DataFrame:
    return editions.withColumn("edition", F.try_add("edition", F.lit(1)))


def normalize_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each score with its share of the edition's total."""
    return scores.normalize_scores(
        checkpoint(_editions(spark, folder)), EDITION_KEYS, "share"
    )


NORMALIZE_SCORES_SQL = f"""WITH {SHEETS_CTE}
SELECT *, score / nullif(sum(score) OVER (PARTITION BY sheet, edition), 0) AS share FROM sheets"""


def score_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the L1, L2 and L-infinity distances between consecutive editions."""
    editions = _editions(spark, folder)
    return scores.score_distance(
        editions, _shift_to_next_edition(editions), EDITION_KEYS
    )


_EDITION_DELTAS_CTE = f"""{SHEETS_CTE},
previous AS (SELECT * REPLACE (edition + 1 AS edition) FROM sheets),
moves AS (
    SELECT sheet, edition, coalesce(o.score, 0) AS old,
           abs(coalesce(n.score, 0) - coalesce(o.score, 0)) AS change
    FROM sheets n FULL JOIN previous o USING (sheet, edition, id)
    JOIN (SELECT sheet, edition FROM sheets INTERSECT SELECT sheet, edition FROM previous)
        USING (sheet, edition))"""
SCORE_DISTANCE_SQL = f"""WITH {_EDITION_DELTAS_CTE}
SELECT sheet, edition, count(*) AS n_ids,
       sum(change) AS l1, sqrt(sum(change * change)) AS l2, max(change) AS linf
FROM moves GROUP BY ALL"""


def scores_close(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each edition is within the ranking convergence tolerance of the previous one."""
    editions = _editions(spark, folder)
    return scores.scores_close(editions, _shift_to_next_edition(editions), EDITION_KEYS)


SCORES_CLOSE_SQL = f"""WITH {_EDITION_DELTAS_CTE}
SELECT sheet, edition, count(*) AS n_ids,
       count(*) FILTER (change > 1e-8 + 1e-5 * old) AS n_moving, n_moving = 0 AS converged
FROM moves GROUP BY sheet, edition"""


def gini(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact Gini coefficient of each edition."""
    stats = inequality.gini(checkpoint(_editions(spark, folder)), EDITION_KEYS)
    mean = F.col("total_score") / F.col("n_ids")
    return stats.select(*EDITION_KEYS, "n_ids", mean.alias("mean_score"), "gini")


GINI_SQL = f"""WITH {SHEETS_CTE}, {build_gini_cte("sheets", "sheet, edition")}
SELECT sheet, edition, n AS n_ids, total / n AS mean_score, gini FROM inequality"""


def lorenz_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each edition's Lorenz curve: the cumulative share of the total score at each percentile."""
    return inequality.lorenz_curve(checkpoint(_editions(spark, folder)), EDITION_KEYS)


LORENZ_CURVE_SQL = f"""WITH {SHEETS_CTE},
running AS (
    SELECT sheet, edition, row_number() OVER rising AS n_lowest, sum(score) OVER rising AS held
    FROM sheets WINDOW rising AS (PARTITION BY sheet, edition ORDER BY score, id)),
marks AS (
    SELECT sheet, edition, p::INT AS "percent", n * p // 100 AS n_lowest, total
    FROM (SELECT sheet, edition, count(*) AS n, sum(score) AS total FROM sheets GROUP BY ALL),
         range(1, 101) percents(p)
    WHERE total > 0)
SELECT sheet, edition, "percent", n_lowest, coalesce(held, 0) / total AS share
FROM marks LEFT JOIN running USING (sheet, edition, n_lowest)"""


def approx_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quantiles and Gini coefficient of each edition."""
    return inequality.estimate_distribution(_editions(spark, folder), EDITION_KEYS)


def validate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each raw edition has exactly one score per known page and sums to 1."""
    sheets = read_table(spark, folder, "score_sheets")
    return scores.validate_scores(
        read_table(spark, folder, "vertices"), sheets, EDITION_KEYS
    )


VALIDATE_SCORES_SQL = """
SELECT *, n_scores = n_vertices AND n_missing = 0 AS count_ok,
       n_bad = 0 AND abs(total - 1) <= 1e-8 + 1e-5 AS sum_ok
FROM (
    SELECT sheet, edition, n_vertices, count(*) AS n_scores,
           n_vertices - count(DISTINCT v.id) AS n_missing, count(*) - count(v.id) AS n_unknown,
           count(*) - count(*) FILTER (isfinite(score) AND score >= 0) AS n_bad,
           coalesce(sum(score) FILTER (isfinite(score) AND score >= 0), 0) AS total
    FROM score_sheets s LEFT JOIN vertices v ON v.id = s.id,
         (SELECT count(*) AS n_vertices FROM vertices)
    GROUP BY sheet, edition, n_vertices)"""


def ranked_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a numbered list of page URLs for each edition, in descending score order."""
    page_labels = read_table(spark, folder, "vertices").select("id", "label")
    label = F.coalesce("label", F.col("id").cast("string")).alias("label")
    labeled_scores = _editions(spark, folder).join(page_labels, "id", "left")
    report_input = checkpoint(
        labeled_scores.select(*EDITION_KEYS, "id", label, "score")
    )
    return report.ranked_report(report_input, EDITION_KEYS, "label")


RANKED_REPORT_SQL = f"""WITH {SHEETS_CTE}
SELECT *, row_number() OVER (PARTITION BY sheet, edition ORDER BY score DESC, label, id) AS position,
       'Node ' || label || ': ' || printf('%.6f', score) AS line
FROM (
    SELECT sheet, edition, id, coalesce(v.label, id::VARCHAR) AS label, score
    FROM sheets LEFT JOIN vertices v USING (id))"""
