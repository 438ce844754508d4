"""Tests that streaming jobs never drop or duplicate rows, regardless of batching or restarts."""

import pyarrow.parquet as pq
import pytest

from debtlens import Inputs
from debtlens.cli import main
from debtlens.sources.tables import table_path
from debtlens.streaming import runner
from debtlens.streaming.borrowing import ForeignCurrencyService
from debtlens.streaming.revisions import CurrentCells, InputReadiness, RevisionActivity
from debtlens.streaming.submissions import SheetAnalysis
from tests import builders as make
from tests.builders import day, sorted_tuples
from tests.comparison import assert_same_rows, run_cross_check
from tests.stops import stopped_at


@pytest.fixture
def arrivals(tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()
    return folder


def write_input_batch(source_dir, batch) -> None:
    pq.write_table(batch, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("after", [False, True], ids=["before_write", "after_write"])
@pytest.mark.parametrize(
    ("job", "name"),
    [
        (CurrentCells, "stream_current_cells"),
        (RevisionActivity, "stream_revision_activity"),
        (InputReadiness, "stream_input_readiness"),
        (ForeignCurrencyService, "stream_fc_service"),
    ],
)
def test_handles_overlapping_batches_and_restart(
    spark, odd_folder, tmp_path, arrivals, job, name, after
):
    source_table = pq.read_table(table_path(odd_folder, job.source))
    quarter = source_table.num_rows // 4
    for start, length in (
        (2 * quarter, None),
        (quarter, 2 * quarter),
        (0, 2 * quarter),
    ):
        write_input_batch(arrivals, source_table.slice(start, length))

    def run_job():
        job_instance = job(Inputs(spark, odd_folder), f"{tmp_path}/out")
        return job_instance.catch_up(str(arrivals), batch_bytes=1)

    with stopped_at("results", "batch_1", after):
        run_job()
    assert_same_rows(run_job().drop("first_seen"), run_cross_check(name, odd_folder))


def test_cancellation_recomputes_only_affected_entity(spark, tmp_path, arrivals):
    inputs = make.inputs(
        spark,
        entity_params=[make.entity(n, last_year=2020) for n in (1, 2)],
        instruments=[make.instrument("a", 5.0, 0, 1)],
    )
    job = ForeignCurrencyService(inputs, f"{tmp_path}/out")
    first_batch = [
        make.tranche("a", 2020, -30.0),
        make.tranche("a", 2020, 8.0, entity_id=2),
    ]
    write_input_batch(arrivals, make.arrow_table("disbursements", first_batch))
    assert sorted_tuples(job.catch_up(str(arrivals)), "entity_id", "stock") == [
        (1, 0),
        (2, 8),
    ]

    write_input_batch(
        arrivals,
        make.arrow_table(
            "disbursements", [*first_batch, make.tranche("a", 2020, 100.0)]
        ),
    )
    assert sorted_tuples(job.catch_up(str(arrivals)), "entity_id", "stock") == [
        (1, 70),
        (2, 8),
    ]
    assert sorted_tuples(
        spark.read.parquet(job.results.last_written()), "entity_id"
    ) == [(1,)]


def test_single_entity_batch_scans_one_bucket(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    entities = [make.entity(n, last_year=2020) for n in range(40)]
    inputs = make.inputs(
        spark, entity_params=entities, instruments=[make.instrument("a", 5, 0, 1)]
    )
    job = ForeignCurrencyService(inputs, f"{tmp_path}/out")
    disbursements = [make.tranche("a", 2020, 8.0, entity_id=n) for n in range(40)]
    job.apply(make.table(spark, "disbursements", disbursements), "first")
    scanned_layers = []
    original_scan = job.drawings._scan

    def spy_scan(commit, layers):
        scanned_layers.extend(layers := list(layers))
        return original_scan(commit, layers)

    monkeypatch.setattr(job.drawings, "_scan", spy_scan)
    job.apply(
        make.table(spark, "disbursements", [make.tranche("a", 2020, 1.0)]), "second"
    )
    assert len({layer.rpartition("=")[2] for layer in scanned_layers}) == 1
    stocks = sorted_tuples(job.results.read(), "entity_id", "stock")
    assert stocks == [(n, 9 if n == 1 else 8) for n in range(40)]


def test_only_newer_valid_sheet_replaces_results(spark, tmp_path, arrivals):
    entities = [make.entity(first_year=2019, last_year=2020)]
    inputs = make.inputs(
        spark, entity_params=entities, series_catalog=[make.declared("GE")]
    )
    first = make.sheet("name,2019,2020\nGE,1,2", sheet_id=5, received_at=day(5))
    older = make.sheet("name,2019,2020\nGE,3,4", sheet_id=6, received_at=day(4))
    invalid = make.sheet("name,2019\nBX,5", sheet_id=7, received_at=day(7))
    newer = make.sheet("name,2020\nGE,6", sheet_id=8, received_at=day(5))
    job = SheetAnalysis(inputs, f"{tmp_path}/out", series=["GE"])

    def ingest_sheets(*sheets):
        write_input_batch(arrivals, make.arrow_table("input_sheets", sheets))
        return sorted_tuples(
            job.catch_up(str(arrivals)), "fiscal_year", "sheet_id", "GE"
        )

    assert ingest_sheets(first, invalid) == [(2019, 5, 1), (2020, 5, 2)]
    assert ingest_sheets(older, invalid, first) == [(2019, 5, 1), (2020, 5, 2)]
    assert job.results.is_at("batch_0")
    with stopped_at("results"):
        ingest_sheets(newer, invalid)
    assert ingest_sheets() == [(2019, 8, None), (2020, 8, 6)]
    assert sorted_tuples(job.rejected.read(), "sheet_id", "verdict") == [
        (7, "missing_inputs")
    ]


def test_backfill_respects_batch_byte_limit(spark, tmp_path, arrivals):
    for year in range(2000, 2006):
        write_input_batch(
            arrivals, make.arrow_table("series_cells", [make.cell("GE", year, 1.0)])
        )
    job = CurrentCells(Inputs(spark), f"{tmp_path}/out")
    max_file_bytes = max(file.stat().st_size for file in arrivals.iterdir())
    assert job.backfill(str(arrivals), batch_bytes=max_file_bytes + 1).count() == 6
    assert job.results.is_at("batch_5")


@pytest.mark.parametrize("job", [RevisionActivity, CurrentCells])
def test_backfill_sizes_state_partitions_by_row_count(
    spark, tmp_path, arrivals, monkeypatch, job
):
    monkeypatch.setattr(runner, "ROWS_PER_STATE_PARTITION", 2)
    cells = [make.cell("GE", 2000 + n, 1.0, reported_at=day(n)) for n in range(9)]
    write_input_batch(arrivals, make.arrow_table("series_cells", cells))
    assert (
        job(make.inputs(spark), f"{tmp_path}/out").backfill(str(arrivals)).count() == 9
    )
    assert len(list(tmp_path.glob("out/progress/state/0/[0-9]*"))) == 8


def test_cli_stream_command_processes_available_files(
    spark, small_folder, tmp_path, arrivals
):
    write_input_batch(
        arrivals, make.arrow_table("series_cells", [make.cell("GE", 2020, 1.0)])
    )
    main(
        [
            "stream",
            "current-cells",
            "--watch",
            str(arrivals),
            small_folder,
            f"{tmp_path}/out",
        ]
    )
    cells_df = CurrentCells(Inputs(spark), f"{tmp_path}/out").results.read()
    assert sorted_tuples(cells_df, "series_code", "amount") == [("GE", 1)]
