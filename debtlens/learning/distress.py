"""Early warning model: predict the probability of debt distress from prior-year indicators."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import finite_or_null
from debtlens.learning.registry import (
    apply_saved_model,
    fit_and_save,
    publish_holdout_metrics,
)
from debtlens.operators.panel import PANEL_KEY
from debtlens.plans.model import DebtModel
from debtlens.session import materialize

FEATURES = {
    "debt_to_gdp": "lag(try_divide(PPG_X_MLT, NGDPD)) OVER years",
    "current_account_to_gdp": "lag(try_divide(BCA, NGDPD)) OVER years",
    "reserves_to_imports": "lag(try_divide(RES, BM)) OVER years",
    "growth_factor": "try_divide(lag(NGDP_R) OVER years, lag(NGDP_R, 2) OVER years)",
}
HOLDOUT_YEARS = 2
CLIP_QUANTILE = 0.02


def get_labelled_years(model: DebtModel) -> DataFrame:
    """Return labelled historical years with no null features, flagging the latest as holdout."""
    formulas = FEATURES | {
        "is_holdout": f"fiscal_year >= projection_year - {HOLDOUT_YEARS}"
    }
    has_all_features = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    return (
        model.with_formulas(formulas)
        .series("is_history", *formulas)
        .where(f"is_history AND {has_all_features}")
        .join(model.inputs.distress_labels, list(PANEL_KEY))
        .select(*PANEL_KEY, "in_distress", *formulas)
    )


def train_distress_model(model: DebtModel, output: str) -> DataFrame:
    """Fit and save a logistic regression, publish holdout metrics, and score labelled years."""
    labelled_df = materialize(get_labelled_years(model), "distress-examples")
    train_df = labelled_df.where("NOT is_holdout").selectExpr(
        "*", "double(in_distress) AS label"
    )
    model_path = fit_and_save(_build_pipeline(train_df), train_df, output)
    scored_df = score_distress(labelled_df, model_path)
    publish_holdout_metrics(
        _evaluate_holdout(scored_df.where("is_holdout")), model_path, output
    )
    return scored_df.select(*PANEL_KEY, "in_distress", "is_holdout", "probability")


def score_distress(df: DataFrame, model_path: str | None) -> DataFrame:
    """Add `probability`, predicted from the `FEATURES` columns. Defaults to 0.5 without a model."""
    if model_path is None:
        return df.withColumn("probability", F.lit(0.5))
    probability = vector_to_array("probability")[1].alias("probability")
    return apply_saved_model(model_path, df).select(*df.columns, probability)


def _build_pipeline(train_df: DataFrame) -> Pipeline:
    """Build a pipeline that clips features to training quantiles, so unit errors can't skew it."""
    quantiles = f"array({CLIP_QUANTILE}, {1 - CLIP_QUANTILE})"
    clip_bounds = train_df.selectExpr(
        *(
            f"nvl(percentile_approx({finite_or_null(name)}, {quantiles}), array(0D, 0D))"
            for name in FEATURES
        )
    ).first()
    clipped = {
        f"{name}_clipped": f"least(greatest({name}, {low!r}D), {high!r}D)"
        for name, (low, high) in zip(FEATURES, clip_bounds)
    }
    columns = ", ".join(f"{sql} AS {name}" for name, sql in clipped.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(clipped), outputCol="features"),
        LogisticRegression(family="binomial", regParam=1e-3),
    ]
    return Pipeline(stages=stages)


def _evaluate_holdout(holdout_df: DataFrame) -> DataFrame:
    predictions_df = holdout_df.selectExpr(
        "probability", "double(in_distress) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        predictions_df
    )
    return predictions_df.selectExpr(
        "count(*) AS holdout_rows",
        f"IF(min(label) < max(label), double('{auc}'), NULL) AS area_under_roc",
        "avg(pow(probability - label, 2)) AS brier_score",
        "avg(probability) AS mean_probability",
        "avg(label) AS distress_share",
    )
