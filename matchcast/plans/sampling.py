"""Training-data jobs: label encoding, class weights, splits and folds over current matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.labels import normalize_outcome
from matchcast.operators import sampling as S
from matchcast.plans.common import CURRENT_FIXTURES_SQL, current
from matchcast.plans.quality import NORMALIZE_SQL

LABELLED_SQL = CURRENT_FIXTURES_SQL + f""",
lab AS (SELECT match_id, fixture_date_utc, {NORMALIZE_SQL} AS label FROM cf),
labelled AS (SELECT * FROM lab WHERE label IN ('A', 'D', 'H'))"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.labelled_current(current(spark, data_dir, ["match_outcome", "fixture_date_utc"]))


def encode_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of every current match's normalised label (alphabetical classes, nulls left out)."""
    cur = current(spark, data_dir, ["match_outcome"]).select("match_id", normalize_outcome("match_outcome").alias("label"))
    return S.encode_labels(cur).select("match_id", "label", F.col("label_index").cast("int"),
                                       F.col("n_classes").cast("int"))


ENCODE_OUTCOME_LABELS_SQL = "WITH " + LABELLED_SQL + """,
nn AS (SELECT * FROM lab WHERE label IS NOT NULL),
cls AS (SELECT label, (row_number() OVER (ORDER BY label COLLATE "C") - 1)::INTEGER AS label_index FROM (SELECT DISTINCT label FROM nn))
SELECT nn.match_id, nn.label, cls.label_index, (SELECT count(*) FROM cls)::INTEGER AS n_classes
FROM nn JOIN cls ON nn.label = cls.label"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome class present: rows and the balancing weight n / (K * n_rows)."""
    counts = S.class_counts(_labelled(spark, data_dir))
    w = S.balanced_weights(counts)
    return spark.createDataFrame([(c, counts[c], w[c]) for c in sorted(counts)],
                                 "label string, n_rows bigint, weight double")


BALANCED_CLASS_WEIGHTS_SQL = "WITH " + LABELLED_SQL + """
SELECT label, count(*) AS n_rows, (SELECT count(*) FROM labelled) / ((SELECT count(DISTINCT label) FROM labelled) * count(*)) AS weight
FROM labelled GROUP BY label"""


def stratified_holdout_split(spark: SparkSession, data_dir: str, share: float = 0.333, seed: int = 42) -> DataFrame:
    """Seeded train/test split of labelled matches keeping each class's share (exact counts per class)."""
    return S.stratified_split(_labelled(spark, data_dir), share=share, seed=seed).select("match_id", "label", "split")


STRATIFIED_HOLDOUT_SPLIT_SQL = "WITH " + LABELLED_SQL + """,
r AS (
  SELECT match_id, label, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || match_id::VARCHAR), match_id) - 1 AS rk,
         count(*) OVER (PARTITION BY label) AS nc
  FROM labelled)
SELECT match_id, label, CASE WHEN rk < round(0.333 * nc) THEN 'test' ELSE 'train' END AS split FROM r"""


def stratified_fold_assignment(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five stratified folds: within each class, matches ranked by key and dealt round-robin."""
    return S.stratified_folds(_labelled(spark, data_dir), k).select("match_id", "label", "fold")


STRATIFIED_FOLD_ASSIGNMENT_SQL = "WITH " + LABELLED_SQL + """
SELECT match_id, label, ((row_number() OVER (PARTITION BY label ORDER BY match_id) - 1) % 5)::INTEGER AS fold FROM labelled"""


def rolling_weekly_splits(spark: SparkSession, data_dir: str, train_weeks: int = 8) -> DataFrame:
    """Weekly rolling validation folds: each week's matches tested against the eight weeks before it."""
    return S.rolling_weekly_splits(_labelled(spark, data_dir), train_weeks).select("fold_week", "match_id", "role")


ROLLING_WEEKLY_SPLITS_SQL = "WITH " + LABELLED_SQL + """,
m AS (SELECT match_id, date_trunc('week', fixture_date_utc)::DATE AS week FROM labelled),
tw AS (SELECT DISTINCT week FROM m),
valid AS (SELECT tw.week FROM tw WHERE EXISTS (SELECT 1 FROM m WHERE m.week >= tw.week - INTERVAL 56 DAY AND m.week < tw.week))
SELECT v.week AS fold_week, m.match_id, 'test' AS role FROM valid v JOIN m ON m.week = v.week
UNION ALL
SELECT v.week, m.match_id, 'train' FROM valid v JOIN m ON m.week >= v.week - INTERVAL 56 DAY AND m.week < v.week"""
