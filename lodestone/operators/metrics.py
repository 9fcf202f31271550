"""Classification and regression metrics as DataFrame aggregates.

Everything is derived from the confusion matrix, one ``groupBy`` of
(label, prediction) with a map-side partial count, so its size is the number
of class pairs, never the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Row count per occurring (label, prediction) pair."""
    return (df.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("count")))


def class_precision(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Precision per class among actual or predicted values; 0.0 for a class never predicted."""
    cm = confusion_matrix(df, label_col, prediction_col)
    classes = (cm.select(F.col("label").alias("class"))
               .union(cm.select(F.col("prediction").alias("class"))).distinct()
               .where(F.col("class").isNotNull()))
    predicted = cm.groupBy(F.col("prediction").alias("class")).agg(
        F.sum("count").alias("predicted"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("tp"))
    return (classes.join(predicted, "class", "left")
            .select("class", F.coalesce(F.col("tp") / F.col("predicted"), F.lit(0.0)).alias("precision")))


def accuracy(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label; null on no rows."""
    hit = F.coalesce(F.col(label_col) == F.col(prediction_col), F.lit(False)).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"))


def _per_class(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """(n, tp, p, r) per actual class, from the confusion matrix."""
    cm = confusion_matrix(df, label_col, prediction_col)
    support = cm.groupBy(F.col("label").alias("class")).agg(
        F.sum("count").alias("n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("tp"))
    predicted = cm.groupBy(F.col("prediction").alias("class")).agg(F.sum("count").alias("predicted"))
    return (support.where(F.col("class").isNotNull()).join(predicted, "class", "left")
            .select("n", "tp", (F.col("tp") / F.col("predicted")).alias("p"), (F.col("tp") / F.col("n")).alias("r")))


def _f1() -> F.Column:
    return F.when((F.coalesce("p", F.lit(0.0)) + F.col("r")) > 0,
                  2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)


def weighted_f1(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Support-weighted F1 over the actual classes."""
    per_class = _per_class(df, label_col, prediction_col)
    return per_class.agg((F.sum(F.col("n") * _f1()) / F.sum("n")).alias("weighted_f1"))


def accuracy_and_weighted_f1(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row (accuracy, weighted_f1) from one confusion matrix (rows with a null label are not counted)."""
    per_class = _per_class(df, label_col, prediction_col)
    return per_class.agg((F.sum("tp") / F.sum("n")).alias("accuracy"),
                         (F.sum(F.col("n") * _f1()) / F.sum("n")).alias("weighted_f1"))


def rmse(df: DataFrame, label_col: str = "rating", prediction_col: str = "prediction") -> DataFrame:
    """Root-mean-square error, skipping rows with a null label or prediction."""
    err = F.pow(F.col(label_col).cast("double") - F.col(prediction_col).cast("double"), 2)
    return df.agg(F.sqrt(F.avg(err)).alias("rmse"))


def _metric_value(frame: DataFrame) -> float | None:
    row = frame.first()
    return None if row is None else row[0]


def accuracy_value(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> float | None:
    return _metric_value(accuracy(df, label_col, prediction_col))


def weighted_f1_value(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> float | None:
    return _metric_value(weighted_f1(df, label_col, prediction_col))


def rmse_value(df: DataFrame, label_col: str = "rating", prediction_col: str = "prediction") -> float | None:
    return _metric_value(rmse(df, label_col, prediction_col))


# Expected-result SQL (DuckDB) over a view ``scored`` (label, prediction).
CONFUSION_MATRIX_SQL = "SELECT label, prediction, count(*) AS count FROM scored GROUP BY label, prediction"
CLASS_PRECISION_SQL = """
WITH c AS (SELECT label AS class FROM scored UNION SELECT prediction FROM scored)
SELECT c.class, COALESCE((SELECT count(*) FILTER (WHERE label = prediction) / count(*)::DOUBLE
                          FROM scored s WHERE s.prediction = c.class HAVING count(*) > 0), 0.0) AS precision
FROM c WHERE c.class IS NOT NULL
"""
ACCURACY_SQL = "SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM scored"
WEIGHTED_F1_SQL = """
WITH s AS (SELECT label AS class, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS tp
           FROM scored GROUP BY label),
     p AS (SELECT prediction AS class, count(*) AS predicted FROM scored GROUP BY prediction),
     f AS (SELECT n, tp / p.predicted::DOUBLE AS pr, tp / n::DOUBLE AS rc FROM s LEFT JOIN p USING (class)
           WHERE s.class IS NOT NULL)
SELECT sum(n * CASE WHEN COALESCE(pr, 0) + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) / sum(n)
       AS weighted_f1 FROM f
"""
