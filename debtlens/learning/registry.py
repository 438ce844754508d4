"""Persistence for fitted models and their evaluation metrics."""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.sources.results import ResultTable


def fit_and_save(pipeline: Pipeline, train_df: DataFrame, output: str) -> str | None:
    """Fit and save a model under `<output>/models`. Return its new path, or None on empty input."""
    if train_df.isEmpty():
        return None
    path = f"{output}/models/{uuid.uuid4().hex}"
    pipeline.fit(train_df).save(path)
    return path


def apply_saved_model(path: str, df: DataFrame) -> DataFrame:
    """Load the model saved at `path` and apply it to `df`."""
    return PipelineModel.load(path).transform(df)


def publish_holdout_metrics(
    metrics_df: DataFrame, model_path: str | None, output: str
) -> None:
    """Publish holdout metrics and the evaluated model's path to `<output>/quality`."""
    report_df = metrics_df.withColumn("model_path", F.lit(model_path).cast("string"))
    ResultTable(metrics_df.sparkSession, f"{output}/quality").publish(report_df)
