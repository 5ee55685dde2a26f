"""Jobs over the prediction log: deployed-model scores joined with the later outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import metrics
from basketlens.operators.reports import write_report
from basketlens.sources.tables import read_table


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.outcomes(read_table(spark, tables_dir, "prediction_log"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_scored(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_metrics(_scored(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, tables_dir))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(_scored(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_curve(_scored(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.pr_curve(_scored(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Rounded metrics per model with the best one flagged; also written as a report."""
    return write_report(metrics.model_comparison(_scored(spark, tables_dir)), reports, "model_metrics")


# --- Reference queries (DuckDB) for the jobs above. ---

_SCORED = """WITH s AS (
  SELECT Model AS model, CASE WHEN Outcome IN ('Returned', 'Cancelled') THEN 1 ELSE 0 END AS y,
         Predicted AS predicted, Score AS score
  FROM prediction_log WHERE Outcome IS NOT NULL
)"""

CONFUSION_MATRIX_SQL = _SCORED + """,
cells AS (SELECT m.model, a.actual, p.predicted FROM (SELECT DISTINCT model FROM s) m,
          (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT cells.model, cells.actual, cells.predicted, CAST(count(s.y) AS BIGINT) AS n_rows
FROM cells LEFT JOIN s ON s.model = cells.model AND s.y = cells.actual AND s.predicted = cells.predicted
GROUP BY 1, 2, 3"""

CLASSIFICATION_METRICS_SQL = _SCORED + """,
c AS (SELECT model, count(*) FILTER (WHERE predicted = 1 AND y = 1) AS tp,
        count(*) FILTER (WHERE predicted = 1 AND y = 0) AS fp,
        count(*) FILTER (WHERE predicted = 0 AND y = 1) AS fn,
        count(*) FILTER (WHERE predicted = 0 AND y = 0) AS tn FROM s GROUP BY 1),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT model, tp, fp, fn, tn, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM m"""

_AUC = """,
sc AS (SELECT model, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM s GROUP BY 1, 2),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc),
auc AS (SELECT model, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
        FROM cum GROUP BY 1)"""

ROC_AUC_SQL = _SCORED + _AUC + "\nSELECT model, n_pos, n_neg, roc_auc FROM auc"

ROC_CURVE_SQL = _SCORED + """,
sc AS (SELECT model, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM s GROUP BY 1, 2),
tot AS (SELECT model, sum(pos) AS n_pos, sum(neg) AS n_neg FROM sc GROUP BY 1),
pts AS (
  SELECT model, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         row_number() OVER (PARTITION BY model ORDER BY score DESC) AS idx
  FROM sc WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  UNION ALL SELECT model, NULL, 0, 0, 0 FROM tot
),
nb AS (SELECT *, lag(tp) OVER o AS ptp, lag(fp) OVER o AS pfp, lead(tp) OVER o AS ntp, lead(fp) OVER o AS nfp
       FROM pts WINDOW o AS (PARTITION BY model ORDER BY idx)),
kept AS (SELECT * FROM nb WHERE NOT (ptp IS NOT NULL AND ntp IS NOT NULL AND tp - ptp = ntp - tp
                                     AND fp - pfp = nfp - fp))
SELECT kept.model, CAST(row_number() OVER (PARTITION BY kept.model ORDER BY idx) - 1 AS INTEGER) AS point_no,
       score AS threshold, fp / n_neg::DOUBLE AS fpr, tp / n_pos::DOUBLE AS tpr
FROM kept JOIN tot USING (model) WHERE n_pos > 0 AND n_neg > 0"""

PR_CURVE_SQL = _SCORED + """,
sc AS (SELECT model, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM s GROUP BY 1, 2),
tot AS (SELECT model, sum(pos) AS n_pos, count(*) AS k FROM sc GROUP BY 1 HAVING sum(pos) > 0),
pts AS (SELECT model, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
          row_number() OVER (PARTITION BY model ORDER BY score) - 1 AS point_no
        FROM sc WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT pts.model, CAST(point_no AS INTEGER) AS point_no, score AS threshold, tp / (tp + fp)::DOUBLE AS precision,
       tp / n_pos::DOUBLE AS recall FROM pts JOIN tot USING (model)
UNION ALL
SELECT model, CAST(k AS INTEGER), NULL, 1.0, 0.0 FROM tot"""

MODEL_COMPARISON_SQL = _SCORED + _AUC + """,
c AS (SELECT model, count(*) FILTER (WHERE predicted = 1 AND y = 1) AS tp,
        count(*) FILTER (WHERE predicted = 1 AND y = 0) AS fp,
        count(*) FILTER (WHERE predicted = 0 AND y = 1) AS fn FROM s GROUP BY 1),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r FROM c),
r AS (SELECT m.model, round_even(p * 1000, 0) / 1000 AS precision, round_even(r * 1000, 0) / 1000 AS recall,
        round_even(coalesce(2 * p * r / nullif(p + r, 0), 0.0) * 1000, 0) / 1000 AS f1,
        round_even(roc_auc * 1000, 0) / 1000 AS roc_auc FROM m JOIN auc USING (model))
SELECT model, precision, recall, f1, roc_auc,
       CASE WHEN row_number() OVER (ORDER BY recall DESC, model) = 1 THEN 1 ELSE 0 END AS is_best FROM r"""
