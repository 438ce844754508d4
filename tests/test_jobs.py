"""Tests for batch jobs: published outputs, failure recovery and incremental refresh."""

import shutil

import pytest

from debtlens import Computed, DebtModel, Definitions, Inputs
from debtlens.cli import main
from debtlens.operators.custom import smoothed
from debtlens.operators.formulas import FormulaError
from debtlens.operators.panel import PANEL_KEY
from debtlens.plans import publications, quarantine
from debtlens.plans.analysis import PANEL_SERIES, AnalysisRun, run_analysis
from debtlens.plans.incremental import LOG_ID_COLUMNS, refresh_analysis
from debtlens.sources import files
from debtlens.sources.results import ResultTable
from tests import builders as make
from tests.builders import NAN, day, sorted_tuples
from tests.comparison import assert_same_rows, run_cross_check
from tests.stops import stopped_at


def list_completed_writes(output_dir) -> set[str]:
    return {
        str(marker.parent.relative_to(output_dir))
        for marker in output_dir.rglob("_SUCCESS")
    }


@pytest.fixture
def read(monkeypatch) -> list[str]:
    """Record the input files of each published table as a space-separated string."""
    input_files = []
    original_publish = ResultTable.publish

    def publish_spy(self, rows, label=""):
        input_files.append(" ".join(rows.inputFiles()))
        return original_publish(self, rows, label)

    monkeypatch.setattr(ResultTable, "publish", publish_spy)
    return input_files


def test_interrupted_analysis_resumes_and_reads_logs_once(
    spark, odd_folder, tmp_path, capsys, read
):
    with stopped_at("panel"):
        run_analysis(spark, odd_folder, str(tmp_path))
    assert ResultTable(spark, f"{tmp_path}/panel").last_commit() is None
    writes_before = list_completed_writes(tmp_path)
    assert len(writes_before) == 10

    panel_df = run_analysis(spark, odd_folder, str(tmp_path))
    main(["analyse", odd_folder, str(tmp_path)])
    (written_path,) = list_completed_writes(tmp_path) - writes_before
    assert capsys.readouterr().out.strip() == f"{tmp_path}/{written_path}"

    assert panel_df.columns == [*PANEL_KEY, *PANEL_SERIES]
    for name in ("ledger_analysis", "input_panel", "debt_dynamics", "key_assumptions"):
        expected = run_cross_check(name, odd_folder)
        assert_same_rows(panel_df.select(*expected.column_names), expected)
    missing_df = ResultTable(spark, f"{tmp_path}/quarantine/missing_inputs").read()
    assert_same_rows(missing_df, run_cross_check("missing_inputs", odd_folder))
    model = DebtModel.from_folder(spark, odd_folder)
    for report in (quarantine.rejected_tranches, quarantine.rejected_payments):
        actual = read_quarantine(spark, tmp_path, report.__name__)
        expected = report(model)
        assert actual.columns == expected.columns
        assert actual.exceptAll(expected).union(expected.exceptAll(actual)).isEmpty()
    assert [
        sum(f"/{log}.parquet" in paths for paths in read) for log in LOG_ID_COLUMNS
    ] == [1, 1, 1, 1]


def test_fingerprint_changes_when_inputs_change(spark, small_folder, tmp_path):
    initial_fingerprint = files.fingerprint_paths(spark, [str(tmp_path)])
    assert files.fingerprint_paths(spark, [str(tmp_path)]) == initial_fingerprint
    shutil.copy(f"{small_folder}/economies.parquet", tmp_path)
    assert files.fingerprint_paths(spark, [str(tmp_path)]) != initial_fingerprint


@pytest.mark.parametrize("stop_at", ["results", "intake"])
def test_refresh_ingests_late_arriving_rows_and_recovers_from_interruption(
    spark, tmp_path, stop_at
):
    entities = [make.entity(n, first_year=2019, last_year=2020) for n in (1, 2, 3)]
    initial_cells = [
        make.cell("GE", 2019, 5.0, entity_id=n, reported_at=day(9)) for n in (1, 2)
    ]
    late_cell = make.cell("GE", 2020, 7.0, entity_id=2, reported_at=day(1))

    def refresh(params, cells):
        inputs = make.inputs(spark, entity_params=params, series_cells=cells)
        return sorted_tuples(refresh_analysis(inputs, str(tmp_path), series=["GE"]))

    refresh(entities[:2], initial_cells)
    with stopped_at(stop_at):
        refresh(entities, [*initial_cells, late_cell])
    refreshed_rows = refresh(entities, [*initial_cells, late_cell])
    assert refreshed_rows == [
        *[(1, 2019, False, 5), (1, 2020, False, None)],
        *[(2, 2019, True, 5), (2, 2020, True, 7)],
        *[(3, 2019, True, None), (3, 2020, True, None)],
    ]
    upserted_df = spark.read.parquet(
        ResultTable(spark, f"{tmp_path}/results").last_written()
    )
    assert {row.entity_id for row in upserted_df.collect()} == {2, 3}

    writes_before = list_completed_writes(tmp_path)
    assert refresh(entities, [*initial_cells, late_cell]) == refreshed_rows
    assert list_completed_writes(tmp_path) == writes_before


def test_refresh_detects_changed_settings_reference_tables_and_definitions(
    spark, tmp_path
):
    cells = [make.cell("fees", 2019, 5.0, entity_id=n) for n in (1, 2, 3, 4)]
    first, *others = (
        make.entity(n, first_year=2019, last_year=2020) for n in (1, 2, 3, 4)
    )

    def refresh(params, factor=2, **tables):
        scaled = Computed(
            lambda panel, by: panel["fees"] * by, ["fees"], {"by": factor}
        )
        definitions = Definitions(
            {"scaled": scaled, "x": "lag(scaled) OVER years"}, extra_series=["fees"]
        )
        inputs = make.inputs(spark, entity_params=params, series_cells=cells, **tables)
        result_df = refresh_analysis(inputs, str(tmp_path), ["x"], definitions)
        return sorted_tuples(result_df.where("fiscal_year > 2019"))

    assert refresh([first, *others]) == [(n, 2020, False, 10) for n in (1, 2, 3, 4)]
    new_params = [
        first,
        others[0] | {"last_year": 2021},
        others[1] | {"last_year": 1800},
    ]
    assert refresh(new_params) == [
        (1, 2020, False, 10),
        (2, 2020, True, 10),
        (2, 2021, True, None),
    ]
    assert refresh([first], series_catalog=[make.declared("GE")]) == [
        (1, 2020, True, 10)
    ]
    assert refresh([first], 3, series_catalog=[make.declared("GE")]) == [
        (1, 2020, True, 15)
    ]


def test_run_resumes_only_when_definitions_are_unchanged(spark, tmp_path):
    def rebuilds_stage(rate=7, weight=0.3, formula="GE + 1", function=smoothed) -> bool:
        formulas = {"a": formula, "b": Computed(function, ["a"], {"weight": weight})}
        definitions = Definitions(formulas, short_term_rate=rate)
        run = AnalysisRun(spark, str(tmp_path), "monday", definitions)
        writes_before = list_completed_writes(tmp_path)
        run.stage("panel", lambda: spark.range(1))
        return list_completed_writes(tmp_path) != writes_before

    changes = (
        {"rate": 8},
        {"weight": 0.4},
        {"formula": "GE"},
        {"function": lambda df, weight: df.a},
    )
    for change in changes:
        assert rebuilds_stage() and not rebuilds_stage() and rebuilds_stage(**change)


def test_rejects_invalid_definition_before_publishing(spark, small_folder, tmp_path):
    with pytest.raises(FormulaError, match="nowhere"):
        run_analysis(
            spark,
            small_folder,
            str(tmp_path),
            definitions=Definitions({"a": "nowhere"}),
        )
    assert not list(tmp_path.iterdir())


def read_quarantine(spark, output_dir, table_name: str):
    return ResultTable(spark, f"{output_dir}/quarantine/{table_name}").read()


def test_quarantines_invalid_settings_and_terms_with_reasons(spark, tmp_path):
    model = make.model(
        spark,
        entity_params=[
            make.entity(1),
            make.entity(2, first_year=18),
            make.entity(3, last_year=2019),
            make.entity(4, discount_rate=NAN),
        ],
        instruments=[
            make.instrument("a", 1.0, 0, 1),
            make.instrument("b", 1.0, 0, 1, currency="fc"),
            make.instrument("c", 1.0, 1, 1),
            make.instrument("d", None, 0, 1, is_external=False),
            make.instrument("e", 1.0, 0, 1, profile_name="nowhere"),
        ],
    )
    assert sorted_tuples(
        publications.check_settings(model, str(tmp_path)), "entity_id"
    ) == [(1,)]
    assert sorted_tuples(
        publications.check_terms(model, str(tmp_path)), "instrument"
    ) == [("a",)]
    assert sorted_tuples(
        read_quarantine(spark, tmp_path, "unusable_settings"), "entity_id", "reason"
    ) == [
        (2, "year_range"),
        (3, "year_order"),
        (4, "discount_rate"),
    ]
    assert sorted_tuples(
        read_quarantine(spark, tmp_path, "unusable_terms"), "instrument", "reason"
    ) == [
        ("b", "currency"),
        ("c", "repayment_period"),
        ("d", "rate"),
        ("e", "profile"),
    ]


def test_every_offer_is_valid_or_quarantined_with_all_columns(
    spark, odd_folder, tmp_path
):
    offers_df = Inputs(spark, odd_folder).loan_offers
    valid_df = publications.check_offers(
        DebtModel.from_folder(spark, odd_folder), str(tmp_path)
    )
    invalid_df = read_quarantine(spark, tmp_path, "invalid_offers")
    assert invalid_df.columns == [*offers_df.columns, "reason"]
    processed_ids = sorted_tuples(valid_df, "offer_id") + sorted_tuples(
        invalid_df, "offer_id"
    )
    assert sorted(processed_ids) == sorted_tuples(offers_df, "offer_id")
    assert invalid_df.select("reason").distinct().count() == 7


def test_every_tranche_is_counted_or_quarantined_with_all_columns(
    spark, odd_folder, tmp_path
):
    model = DebtModel.from_folder(spark, odd_folder)
    publications.check_ledgers(model, str(tmp_path))
    rejected_df = read_quarantine(spark, tmp_path, "rejected_tranches")
    accepted_count = sum(
        drawing.line_count
        for loan in model.loans.collect()
        for drawing in loan.drawings
    )
    assert rejected_df.columns == [*model.inputs.disbursements.columns, "reason"]
    assert (
        accepted_count + rejected_df.count()
        == model.inputs.disbursements.distinct().count()
    )


def test_cli_lists_queries_and_writes_results(spark, small_folder, tmp_path, capsys):
    main(["list"])
    assert "debt_burden " in capsys.readouterr().out
    main(["query", "macro_base", small_folder, f"{tmp_path}/base"])
    output_df = spark.read.parquet(f"{tmp_path}/base")
    assert_same_rows(output_df, run_cross_check("macro_base", small_folder))
