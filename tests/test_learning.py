"""Tests for ML models: holdout metrics, label leakage and degenerate training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from debtlens import DebtModel, Inputs
from debtlens.learning.distress import (
    get_labelled_years,
    train_distress_model,
    score_distress,
)
from debtlens.learning.peers import cluster_creditor_mix
from debtlens.learning.pricing import train_offer_rate_model
from debtlens.operators.old_debt import CLASS_SHARES, compute_creditor_mix
from debtlens.sources.results import ResultTable
from tests import builders as make
from tests.builders import INF, NAN, sorted_tuples
from tests.comparison import assert_same_rows, run_cross_check


def read_quality_metrics(spark, output_dir):
    return ResultTable(spark, f"{output_dir}/quality").read().first()


def test_distress_model_meets_holdout_quality_thresholds(spark, data_dir, tmp_path):
    model = DebtModel.from_folder(spark, f"{data_dir}/sf0.1")
    scored_df = train_distress_model(model, str(tmp_path))
    holdout = scored_df.where("is_holdout").toPandas()
    positive_scores, negative_scores = (
        holdout.probability[holdout.in_distress == x] for x in (True, False)
    )
    auc = np.mean(
        [
            (negative_scores < p).mean() + (negative_scores == p).mean() / 2
            for p in positive_scores
        ]
    )

    metrics = read_quality_metrics(spark, tmp_path)
    assert len(holdout) == metrics.holdout_rows >= 500
    assert auc >= 0.72 and metrics.area_under_roc == approx(auc, abs=0.01)
    assert holdout.probability.mean() == approx(holdout.in_distress.mean(), abs=0.05)
    rescored_df = score_distress(get_labelled_years(model), metrics.model_path)
    assert_same_rows(rescored_df.select(*scored_df.columns), scored_df)


def test_distress_model_requires_all_features_and_has_no_label_leakage(
    spark, data_dir, tmp_path
):
    inputs = Inputs(spark, f"{data_dir}/sf0.01")
    scored_df = train_distress_model(DebtModel(inputs), str(tmp_path))

    panel = run_cross_check("panel", inputs.folder).sort_by("fiscal_year").to_pandas()
    lag1, lag2 = (panel.groupby("entity_id").shift(n) for n in (1, 2))
    ratios = (lag1.PPG_X_MLT + lag1.BCA) / lag1.NGDPD + lag1.RES / lag1.BM
    complete_rows = panel[
        panel.is_history & np.isfinite(ratios + lag1.NGDP_R / lag2.NGDP_R)
    ]
    expected = complete_rows.merge(inputs.distress_labels.toPandas())
    is_holdout = expected.fiscal_year >= expected.projection_year - 2
    assert sorted_tuples(scored_df.drop("probability")) == sorted(
        zip(expected.entity_id, expected.fiscal_year, expected.in_distress, is_holdout)
    )

    flipped_labels_df = scored_df.selectExpr(
        "entity_id", "fiscal_year", "in_distress != is_holdout in_distress"
    )
    rescored_df = train_distress_model(
        DebtModel(inputs.replace(distress_labels=flipped_labels_df)), str(tmp_path)
    )
    assert_same_rows(rescored_df.drop("in_distress"), scored_df.drop("in_distress"))


@pytest.mark.parametrize(
    ("years", "expected"), [([2019], 0.5), ([2016, 2017, 2019], 0)]
)
def test_distress_model_handles_empty_or_single_class_training_set(
    spark, tmp_path, years, expected
):
    codes = ("PPG_X_MLT", "NGDPD", "BCA", "RES", "BM", "NGDP_R")
    model = make.model(
        spark,
        entity_params=[make.entity(first_year=2014)],
        series_cells=[
            cell for code in codes for cell in make.series(code, 2014, [1, 2, 3, 4, 5])
        ],
        distress_labels=[
            {"entity_id": 1, "fiscal_year": y, "in_distress": False} for y in years
        ],
    )
    assert sorted_tuples(train_distress_model(model, str(tmp_path)), "probability") == [
        (expected,)
    ] * len(years)


def test_rate_model_meets_holdout_rmse_threshold_without_label_leakage(
    spark, data_dir, tmp_path
):
    offers_df = Inputs(spark, f"{data_dir}/sf0.01").loan_offers
    scored_df = train_offer_rate_model(offers_df, str(tmp_path))
    holdout = scored_df.where("data_role = 'holdout'").toPandas()
    rmse = np.sqrt(((holdout.predicted_rate - holdout.rate) ** 2).mean())
    assert len(holdout) >= 500 and rmse <= 0.3 * holdout.rate.std(ddof=0)
    assert read_quality_metrics(spark, tmp_path).rmse == approx(rmse)

    altered_offers_df = offers_df.withColumn(
        "rate", F.expr("IF(draw_year >= 2026, 99, rate)")
    )
    rescored_df = train_offer_rate_model(altered_offers_df, str(tmp_path))
    assert_same_rows(
        *(df.select("offer_id", "predicted_rate") for df in (rescored_df, scored_df))
    )


@pytest.mark.parametrize("trained", [True, False])
def test_predicts_finite_rates_for_edge_case_offers(spark, tmp_path, trained):
    unpriced_fields = {"rate": NAN, "creditor_group": "NEW_COM"}
    offers = [
        make.offer(lender="Alba", **unpriced_fields),
        make.offer(lender=" ALBA ", **unpriced_fields),
        make.offer(
            lender=None, amount=INF, grace=-5, maturity=2**31 - 1, **unpriced_fields
        ),
        make.offer(amount=NAN, grace=None, maturity=None, draw_year=2030),
        make.offer(lender="alba", creditor_group="NEW_COM", rate=7.0, draw_year=None),
        make.offer(lender="Borea", creditor_group="NEW_COM", amount=-1.0, rate=3.0),
    ][: 6 if trained else 4]
    scored_df = train_offer_rate_model(
        make.table(spark, "loan_offers", offers), str(tmp_path)
    )
    _, roles, _, predictions = zip(*sorted_tuples(scored_df))
    assert (
        roles
        == ("unpriced", "unpriced", "unpriced", "holdout", "train", "train")[
            : len(offers)
        ]
    )
    assert predictions[0] == predictions[1] and all(
        0 <= rate <= 100 for rate in predictions
    )
    assert any(predictions) == trained


def test_peer_clusters_are_compact_and_centroids_are_published(
    spark, data_dir, tmp_path
):
    model = DebtModel.from_folder(spark, f"{data_dir}/sf0.1")
    creditor_mix_df = compute_creditor_mix(model.payments, model.settings)
    assignments = cluster_creditor_mix(creditor_mix_df, str(tmp_path)).toPandas()
    shares = assignments[list(CLASS_SHARES)]
    centroids = shares.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert assignments.distance.to_numpy() == approx(
        distances[assignments.index, assignments.cluster_no]
    )
    assert np.mean(assignments.distance <= distances.min(axis=1) + 0.001) >= 0.99
    assert (assignments.distance**2).sum() <= (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum() / 2
    published_centroids = sorted_tuples(
        ResultTable(spark, f"{tmp_path}/cluster_means").read()
    )
    assert np.array(published_centroids)[:, 2:] == approx(centroids.to_numpy())


def test_creditor_mix_floors_refunds_and_clusters_a_single_entity(spark, tmp_path):
    service_by_creditor = {
        "club": 30.0,
        "commercial": 10.0,
        "multilateral": -5.0,
        "unlisted": 99.0,
    }
    model = make.model(
        spark,
        entity_params=[make.entity(1), make.entity(2)],
        series_catalog=[
            make.declared(name, "old_service", creditor_class=name)
            for name in service_by_creditor
        ],
        old_service=[
            *(
                make.payment(name, 2020, amount)
                for name, amount in service_by_creditor.items()
            ),
            make.payment("club", 2019, 99.0),
            make.payment("club", 2020, NAN),
            make.payment("club", 2020, -1.0, entity_id=2),
        ],
    )
    peers_df = cluster_creditor_mix(
        compute_creditor_mix(model.payments, model.settings), str(tmp_path)
    )
    assert sorted_tuples(peers_df) == [(1, 0, 0, 0.75, 0, 0.25, 0, 0)]
