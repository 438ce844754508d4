"""Loan pricing model: predict an offer's interest rate from its lender, amount and term."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.codes import EXTERNAL_GROUPS
from debtlens.functions.scalar import literal
from debtlens.learning.registry import (
    apply_saved_model,
    fit_and_save,
    publish_holdout_metrics,
)

NUM_HASHED_FEATURES = 2**15

# Loan terms outside their plausible range are treated as missing.
_LOAN_TERMS = {
    "maturity": "IF(maturity BETWEEN 1 AND 100, maturity, NULL)",
    "grace": "IF(grace BETWEEN 0 AND 100 AND grace < maturity, grace, NULL)",
    "log_amount": "IF(amount BETWEEN 1e-3 AND 1e6, ln(amount), NULL)",
}


def train_offer_rate_model(
    offers_df: DataFrame, output: str, holdout_from: int = 2026
) -> DataFrame:
    """Train on offers drawn before `holdout_from`, save the model and metrics, score all offers."""
    role_expr = f"""CASE WHEN rate IS NULL THEN 'unpriced'
        WHEN draw_year >= {holdout_from} THEN 'holdout' ELSE 'train' END"""
    offers_df = offers_df.withColumn(
        "rate", F.expr("IF(rate BETWEEN 0 AND 100, rate, NULL)")
    )
    offers_df = offers_df.drop("memo").selectExpr("*", f"{role_expr} AS data_role")
    model_path = fit_and_save(
        _build_pipeline(), offers_df.where("data_role = 'train'"), output
    )
    scored_df = predict_rates(offers_df, model_path)
    metrics_df = scored_df.where("data_role = 'holdout'").selectExpr(
        "count(*) AS holdout_rows",
        "sqrt(avg(pow(predicted_rate - rate, 2))) AS rmse",
        "stddev_pop(rate) AS rate_stddev",
    )
    publish_holdout_metrics(metrics_df, model_path, output)
    return scored_df.select("offer_id", "data_role", "rate", "predicted_rate")


def predict_rates(offers_df: DataFrame, model_path: str | None) -> DataFrame:
    """Add `predicted_rate` to loan offers. Defaults to 0 without a model."""
    if model_path is None:
        return offers_df.withColumn("predicted_rate", F.lit(0.0))
    rate_expr = "least(greatest(prediction, 0), 100) AS predicted_rate"
    return apply_saved_model(model_path, offers_df).selectExpr(
        *offers_df.columns, rate_expr
    )


def _build_pipeline() -> Pipeline:
    """Build a ridge regression with an intercept per lender and slopes per creditor group.

    Feature hashing keeps the model size independent of the number of lenders. Unseen lenders fall
    back to their group's intercept.
    """
    features = {"lender_key": "lower(trim(lender))", "group_key": "creditor_group"}
    for group in EXTERNAL_GROUPS:
        in_group = f"creditor_group <=> {literal(group)}"
        for name, term in _LOAN_TERMS.items():
            features[f"{group}_{name}"] = f"IF({in_group}, double({term}), NULL)"
            features[f"{group}_no_{name}"] = (
                f"IF({in_group} AND {term} IS NULL, 1D, NULL)"
            )
    columns = ", ".join(f"{sql} AS {name}" for name, sql in features.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LinearRegression(labelCol="rate", regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages)
