"""Tests for parsing, validating and merging input sheets. The malformed CSV data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from debtlens.cli import main
from debtlens.plans import submissions
from debtlens.sources import csv_files
from debtlens.sources.results import ResultTable
from debtlens.sources.wide_csv import (
    all_blank_or_plain_decimal,
    parse_lines,
    extract_rejects,
)
from tests import builders as make
from tests.builders import day, sorted_tuples
from tests.comparison import assert_same_rows

MESSY_CSV = "\r\n".join(
    [
        "\N{BYTE ORDER MARK}",
        'label, 2021 ,"2020"',
        "GE,1,2",
        'GE, "3.5" ,-4e1',
        '"a ""b"", c",+.5',
        'BX,"1,234.5",n/a',
        ",1,2",
        'BM,"1,2',
        "RES,1,2,3",
    ]
)


def test_load_sheets_lands_files_and_quarantines_invalid_records(spark, tmp_path):
    csv_texts = [MESSY_CSV, "name,FY20\nGE,1", None]
    sheets = [make.sheet(text, sheet_id=n) for n, text in enumerate(csv_texts)]
    cells_df = submissions.load_sheets(
        make.table(spark, "input_sheets", sheets * 2), str(tmp_path)
    )

    assert sorted_tuples(
        cells_df, "sheet_id", "series_code", "fiscal_year", "amount"
    ) == [
        (0, "GE", 2020, -40),
        (0, "GE", 2021, 3.5),
        (0, 'a "b", c', 2021, 0.5),
    ]
    quarantine_df = ResultTable(spark, f"{tmp_path}/quarantine/sheet_contents").read()
    assert sorted_tuples(
        quarantine_df, "sheet_id", "line_no", "fiscal_year", "reason", "text"
    ) == [
        (0, 2, None, "superseded", "GE,1,2"),
        (0, 5, 2020, "not_a_number", "n/a"),
        (0, 5, 2021, "not_a_number", "1,234.5"),
        (0, 6, None, "empty_code", ",1,2"),
        (0, 7, None, "broken_quoting", 'BM,"1,2'),
        (0, 8, None, "too_many_fields", "RES,1,2,3"),
        (1, 1, None, "bad_header", "name,FY20"),
        (2, None, None, "bad_header", None),
    ]
    (landed_file,) = tmp_path.glob(
        "landed/*/*/sheet=1_0_20200101T000000.000000Z/part-*"
    )
    assert landed_file.read_bytes().decode() == MESSY_CSV + "\n"


def test_invalid_resubmission_is_quarantined_without_superseding_valid_sheet(
    spark, tmp_path
):
    sheets = [
        make.sheet("name,2020\nGE,1\nBX", sheet_id=1),
        make.sheet("name,2020\nGE,x\nBX,", sheet_id=2),
        make.sheet("name,2020\nge,1", sheet_id=3, received_at=day(1)),
        make.sheet("name,2020\nGE\nBX", sheet_id=4, entity_id=5),
    ]
    catalog = [make.declared("GE"), make.declared("BX")]
    inputs = make.inputs(spark, input_sheets=sheets * 2, series_catalog=catalog)

    assert sorted_tuples(submissions.validate_sheets(inputs, str(tmp_path))) == [
        (1, 1, "ok", 0, None, 0, False),
        (2, 1, "ok", 0, None, 1, True),
        (3, 1, "missing_inputs", 2, "BX", 0, False),
        (4, 5, "unknown_entity", 0, None, 0, False),
    ]
    rejected_df = ResultTable(spark, f"{tmp_path}/quarantine/rejected_sheets").read()
    assert sorted_tuples(rejected_df, "verdict", "csv_text") == [
        ("missing_inputs", sheets[2]["csv_text"]),
        ("unknown_entity", sheets[3]["csv_text"]),
    ]


def test_merge_applies_only_newer_values_and_is_idempotent(spark, tmp_path):
    inputs = make.inputs(
        spark,
        series_catalog=[make.declared("GE")],
        input_sheets=[
            make.sheet("name,2018,2019,2020,2021\nGE,10,20,,40", received_at=day(5))
        ],
        series_cells=[
            make.cell("GE", 2018, None, reported_at=day(4)),
            make.cell("GE", 2019, 2.0, reported_at=day(5)),
            make.cell("GE", 2020, 3.0, reported_at=day(4)),
        ],
    )
    table = submissions.store_current_cells(inputs, str(tmp_path))
    merged_df = submissions.merge_sheets(table, inputs)

    assert sorted_tuples(merged_df, "fiscal_year", "amount", "outcome") == [
        (2018, 10, "updated"),
        (2019, 2, "kept"),
        (2020, 3, "kept"),
        (2021, 40, "inserted"),
    ]
    assert sorted_tuples(submissions.merge_sheets(table, inputs)) == sorted_tuples(
        merged_df
    )


def test_sheets_are_landed_and_listed_in_bounded_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "FILES_PER_GROUP", 4)
    file_counts = []
    original_read_texts = csv_files.read_texts

    def spy_read_texts(session, paths):
        file_counts.append(
            sum(len(list(Path(path).glob("*/part-*"))) for path in paths)
        )
        return original_read_texts(session, paths)

    monkeypatch.setattr(csv_files, "read_texts", spy_read_texts)
    sheets = [
        make.sheet(f"name,2020\nGE,{n}", sheet_id=-n, entity_id=n) for n in range(12)
    ]
    cells_df = submissions.load_sheets(
        make.table(spark, "input_sheets", sheets), str(tmp_path)
    )
    assert sorted_tuples(cells_df, "entity_id", "sheet_id", "amount") == [
        (n, -n, n) for n in range(12)
    ]
    assert sum(file_counts) == 12 and len(file_counts) == 3


def test_mounted_path_write_matches_store_write_without_extra_files(
    spark, tmp_path, monkeypatch
):
    csv_texts = ["name,2020\r\né,1", "name,2020\nGE,2\n", "", None]
    sheets_df = make.table(spark, "input_sheets", map(make.sheet, csv_texts))
    csv_files.write_sheets(sheets_df, f"file://{tmp_path}/mounted")
    monkeypatch.setattr(csv_files.files, "mounted_path", lambda *_: None)
    csv_files.write_sheets(sheets_df, f"{tmp_path}/store")

    def read_files(pattern):
        files = filter(Path.is_file, tmp_path.glob(pattern))
        return sorted((file.parent.name, file.read_bytes()) for file in files)

    assert (
        read_files("mounted/**/*") == read_files("store/**/part-*")
        and len(read_files("mounted/**/*")) == 4
    )


def test_analysis_from_csv_matches_analysis_from_tables(spark, tmp_path):
    reference_tables = {
        "entity_params": [make.entity(1), make.entity(2, projection_year=2021)],
        "instruments": [
            make.instrument(
                "NEW_IMF", 2.0, 0, 3, profile_name="late", creditor_group="NEW_MULTI"
            ),
            make.local_instrument("New_dom_tbill_lc", 0, 1),
        ],
        "series_catalog": [
            *map(make.declared, ("GE", "GRG", "ENDA")),
            make.declared("NEW_IMF", "disbursements"),
        ],
    }
    csv_text = "name,2020,2021,2022\nGE,9,9,9\nGRG,4,5,6\nENDA,2,2,2\nNEW_IMF,n/a,100,"
    file_contents = {
        "series/1_10_20200101T000000Z.csv": csv_text.replace("100", "7"),
        "series/1_11_20200101T000000.000001Z.csv": csv_text,
        "series/desk b/2_12_20200102T000000Z.csv": csv_text,
        "series/desk b/2_13_20200103T000000Z.csv": "",
        "series/notes.csv": csv_text,
        "rates.csv": "name,2020,2022\nNew_dom_tbill_lc,10,20",
        "profiles.csv": 'name,0,1,3,1200\nlate,,40,60\nbroken,"',
        "own.toml": 'short_term_rate = 7\n[formulas]\ntwice = "2 * new_imf_pv"',
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    for name, rows in reference_tables.items():
        pq.write_table(make.arrow_table(name, rows), tmp_path / f"{name}.parquet")
    output_dir = f"{tmp_path}/out"
    definitions_arg = f"--definitions={tmp_path}/own.toml"
    main(["analyse", "--from-csv", definitions_arg, str(tmp_path), output_dir])

    amounts = {"GE": [9, 9, 9], "GRG": [4, 5, 6], "ENDA": [2, 2, 2]}
    logs = {
        "series_cells": [
            c for code in amounts for c in make.series(code, 2020, amounts[code])
        ],
        "disbursements": [make.tranche("NEW_IMF", 2021, 100.0)],
        "rate_quotes": [
            make.quote("New_dom_tbill_lc", *pair) for pair in ((2020, 10), (2022, 20))
        ],
    }
    logs = {
        name: [row | {"entity_id": n} for row in logs[name] for n in (1, 2)]
        for name in logs
    }
    profiles = [{"profile_name": "late", "pct_by_age": [0, 40, 0, 60]}]
    model = make.model(spark, repayment_profiles=profiles, **reference_tables, **logs)
    expected_df = model.with_formulas({"twice": "2 * new_imf_pv"}).series(
        "residual_stock", "twice"
    )
    panel_df = ResultTable(spark, f"{output_dir}/panel").read()
    assert_same_rows(panel_df.select(*expected_df.columns), expected_df)
    assert make.values_by_year(panel_df.where("entity_id = 2"), "bill_rate")[3:] == [
        None,
        20,
        20,
        20,
    ]
    quarantine_df = ResultTable(spark, f"{output_dir}/quarantine/file_contents").read()
    assert {
        (Path(file).name[:4], reason)
        for file, reason in sorted_tuples(quarantine_df, "file", "reason")
    } == {
        *((name, "not_a_number") for name in ("1_10", "1_11", "2_12")),
        *[("2_13", "bad_header"), ("note", "bad_name"), ("prof", "broken_quoting")],
    }


def test_profile_file_with_invalid_header_is_rejected(spark, tmp_path):
    (tmp_path / "profiles.csv").write_text("name,0,1,Notes\nlate,0,100,\n")
    lines_df = parse_lines(
        csv_files.read_texts(spark, [str(tmp_path)]),
        "file",
        csv_files.AGE_HEADER_PATTERN,
    )
    assert sorted_tuples(extract_rejects(lines_df, []), "reason", "text") == [
        ("bad_header", "name,0,1,Notes")
    ]


def test_validation_fast_path_accepts_only_blanks_and_plain_decimals(spark):
    plain_decimals = ["", ",,", "1,-2.5,,3.", ",".join(["1"] * 5000)]
    other_valid = ["1,1e3", "+.5"]
    invalid = ["1,x", "-", "1.2.3", '"1,5"', "9" * 400, "1e999"]
    header = ",".join(["name", *map(str, range(1000, 6000))])
    body = (
        f"code{n},{cells}"
        for n, cells in enumerate([*plain_decimals, *other_valid, *invalid])
    )
    sheets_df = make.table(
        spark, "input_sheets", [make.sheet("\n".join([header, *body]))]
    )
    lines_df = parse_lines(sheets_df, "sheet_id")
    assert sorted_tuples(
        lines_df.where(all_blank_or_plain_decimal("cells")), "line_no"
    ) == [(n,) for n in range(2, 6)]
    assert sorted_tuples(extract_rejects(lines_df, []), "line_no") == [
        (n,) for n in range(8, 14)
    ]
