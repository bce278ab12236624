"""Classification metrics from (true, predicted) label columns.

Everything is computed from the confusion counts, a table with at most k * k rows for k
classes, so only one aggregation touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.presets import MONTH_STAND_IN, STAND_IN_DEFAULT


def stand_in_prediction(month: Column) -> Column:
    """Rule-based category from the month of the reading, for exercising the metrics."""
    mapping = F.create_map(*[x for m, c in sorted(MONTH_STAND_IN.items()) for x in (F.lit(m), F.lit(c))])
    return F.coalesce(F.try_element_at(mapping, month), F.lit(STAND_IN_DEFAULT))


def confusion_counts(df: DataFrame, true_col: str, pred_col: str) -> DataFrame:
    """Counts by (true, predicted), with every ordered pair of seen classes, zeros included.

    Rows without a true or a predicted class are left out.
    """
    true, predicted = F.col(true_col), F.col(pred_col)
    cells = (
        df.where(true.isNotNull() & predicted.isNotNull())
        .groupBy(true.alias("true_category"), predicted.alias("predicted_category"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    seen = F.array_union(F.collect_set("true_category"), F.collect_set("predicted_category"))
    table = cells.agg(seen.alias("classes"), F.collect_list(F.struct(*cells.columns)).alias("cells"))

    def empty_cells(true_class: Column) -> Column:
        return F.transform(
            "classes",
            lambda c: F.struct(
                true_class.alias("true_category"), c.alias("predicted_category"), F.lit(0).cast("long").alias("n_rows")
            ),
        )

    padded = F.concat("cells", F.flatten(F.transform("classes", empty_cells)))
    return table.select(F.inline(padded)).groupBy("true_category", "predicted_category").agg(F.sum("n_rows").alias("n_rows"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages."""
    true, predicted, n = F.col("true_category"), F.col("predicted_category"), F.col("n_rows")
    none = F.lit(0).cast("long")
    as_true = F.struct(
        true.alias("class_label"), n.alias("support"), none.alias("chosen"), F.when(true == predicted, n).otherwise(none).alias("correct")
    )
    as_predicted = F.struct(predicted.alias("class_label"), none.alias("support"), n.alias("chosen"), none.alias("correct"))
    sums = confusion.select(F.inline(F.array(as_true, as_predicted))).groupBy("class_label").agg(
        *[F.sum(name).alias(name) for name in ("support", "chosen", "correct")]
    )

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    # F1 is 2 correct / (support + chosen), the harmonic mean of precision and recall.
    scores = {
        "precision": ratio(F.col("correct"), F.col("chosen")),
        "recall": ratio(F.col("correct"), F.col("support")),
        "f1": ratio(2 * F.col("correct"), F.col("support") + F.col("chosen")),
    }
    classes = sums.select("class_label", *[score.alias(name) for name, score in scores.items()], "support")
    total = F.sum("support")
    averages = {
        "macro avg": {name: F.avg(name) for name in scores},
        "weighted avg": {name: F.try_divide(F.sum(F.col(name) * F.col("support")), total) for name in scores},
    }
    rows = [
        F.struct(F.lit(label).alias("class_label"), *[mean.alias(name) for name, mean in means.items()], total.alias("support"))
        for label, means in averages.items()
    ]
    # As many entries as there are classes.
    table = classes.agg(F.concat(F.collect_list(F.struct(*classes.columns)), F.array(*rows)).alias("rows"))
    return table.select(F.inline("rows"))


def accuracy(df: DataFrame, true_col: str, pred_col: str) -> DataFrame:
    """Rows, exactly matching rows and their share."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(true_col) == F.col(pred_col)).alias("n_correct"),
    )
    return agg.select(
        F.col("n_rows").cast("long"), F.col("n_correct").cast("long"), F.try_divide(F.col("n_correct"), F.col("n_rows")).alias("accuracy")
    )


def weighted_f1(report: DataFrame) -> DataFrame:
    return report.filter(F.col("class_label") == "weighted avg").select(F.col("f1").alias("weighted_f1"))
