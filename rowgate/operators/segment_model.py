"""Propose a segment for records whose segment is unknown, learned from clean customers.

A Spark ML pipeline (one-hot email domain plus scaled age, multinomial
logistic regression) is trained on labelled customers.  Training and scoring
are distributed Spark jobs; the fitted model is saved so later loads can be
scored without retraining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.text import blank_trim


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@' of the trimmed email."""
    return F.lower(F.substring_index(blank_trim(email), "@", -1))


def segment_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "domain": F.coalesce(email_domain(F.col("email")), F.lit("")),
            "age_scaled": (F.coalesce(F.col("age"), F.lit(0)) / F.lit(100.0)).cast("double"),
        }
    )


def holdout_flag(key: Column) -> Column:
    """Deterministic 20% hold-out: keys whose last character is 0 or 5."""
    return F.substring(key, -1, 1).isin("0", "5")


@dataclass(frozen=True)
class SegmentModel:
    model: PipelineModel
    accuracy: float
    path: str | None


def train_segment_model(labelled: DataFrame, label_col: str = "segment", key_col: str = "customer_id",
                        save_to: str | None = None) -> SegmentModel:
    """Fit on the non-held-out rows and measure accuracy on the hold-out."""
    data = segment_features(labelled).withColumn("_holdout", holdout_flag(F.col(key_col)))
    train = data.where(~F.col("_holdout"))
    test = data.where(F.col("_holdout"))
    label_ix = StringIndexer(inputCol=label_col, outputCol="label").fit(train)
    stages = [
        label_ix,
        StringIndexer(inputCol="domain", outputCol="domain_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["domain_ix"], outputCols=["domain_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["domain_vec", "age_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        IndexToString(inputCol="prediction", outputCol="predicted_segment", labels=label_ix.labels),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("predicted_segment") == F.col(label_col)).cast("double")).alias("a")).first()["a"]
    if save_to is not None:
        model.write().overwrite().save(save_to)
    return SegmentModel(model, float(acc) if acc is not None else 0.0, save_to)


def predict_segments(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_segment`` to rows with ``email`` and ``age``."""
    return model.transform(segment_features(rows))
