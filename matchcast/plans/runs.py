"""Saved prediction runs: predictions as class positions, with a summary that names the run's classes, and a report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import CLASSES
from matchcast.operators.metrics import class_report, confusion_counts
from matchcast.session import new_output_path
from matchcast.sources.tables import write_json_records

PREDICTIONS = "model_id string, match_id bigint, y_true int, y_pred int"
SUMMARY = "model_id string, classes array<string>"


def save_runs(predictions: DataFrame, summaries: DataFrame, path: str) -> None:
    """Write the predictions of one or more runs under a new ``path``, and one JSON summary for each run that has one.

    ``y_true`` and ``y_pred`` are positions, from 0, in the run's own class list, which only its summary holds.
    """
    predictions.select("model_id", "match_id", "y_true", "y_pred").write.partitionBy("model_id").parquet(f"{path}/predictions")
    write_json_records(summaries.select("model_id", "classes"), f"{path}/summaries")


def saved_run_report(spark: SparkSession, path: str, default: tuple[str, ...] = CLASSES) -> DataFrame:
    """One record per saved run: accuracy, confusion matrix, per-class report and number of predicted draws.

    Each run's labels are restored with its own class list, joined as data; a run without a summary uses ``default``.  Results are in
    the order A, D, H whatever the run's order is.  Rows without a known true class don't count.  The records are also written.
    """
    runs = spark.read.schema(PREDICTIONS).parquet(f"{path}/predictions")
    lists = (spark.read.schema(SUMMARY).json(f"{path}/summaries").where("classes is not null")
             .groupBy("model_id").agg(F.min("classes").alias("classes")))
    names = F.coalesce("classes", F.array(*map(F.lit, default)))
    labelled = (runs.join(lists, "model_id", "left")
                .select("model_id", F.get(names, "y_true").alias("truth"), F.get(names, "y_pred").alias("pred")).where(F.col("truth").isin(*CLASSES)))
    counts = confusion_counts(labelled, ["model_id"])
    classes = (class_report(counts, ["model_id"]).where(F.col("row_label").isin(*CLASSES)).groupBy("model_id")
               .agg(F.avg("f1").alias("macro_f1"), F.sort_array(F.collect_list(
                   F.struct(F.col("row_label").alias("label"), "precision", "recall", "f1", "support"))).alias("class_report")))
    cell = lambda truth, pred: F.col(f"n_{truth}_{pred}")
    report = counts.join(classes, "model_id").select(
        "model_id", F.col("n").alias("n_samples"), F.array(*map(F.lit, CLASSES)).alias("classes"),
        (sum((cell(c, c) for c in CLASSES), F.lit(0)) / F.col("n")).alias("accuracy"), "macro_f1",
        sum((cell(c, "D") for c in CLASSES), F.lit(0).cast("long")).alias("n_draw_preds"),
        F.array(*(F.array(*(cell(t, p) for p in CLASSES)) for t in CLASSES)).alias("confusion"), "class_report")
    return write_json_records(report, new_output_path(spark, "run-reports"))
