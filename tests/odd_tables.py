"""Edge-case entities and rows for every rule. All data is synthetic, including the malformed CSV."""

import random

import pyarrow.parquet as pq

from debtlens.codes import (
    CREDITORS,
    FX_CODES,
    INSTRUMENTS,
    LOCAL_INSTRUMENTS,
    SERIES_CODES,
)
from debtlens.sources.tables import SCHEMAS, table_path
from tests import builders as make
from tests.builders import INF, NAN, day, entity

EDGE_CASE_ENTITIES = [
    entity(901, first_year=2019, last_year=2020, scenario="baseline", economy_id=901),
    entity(
        902,
        first_year=2008,
        last_year=2040,
        discount_rate=0.0,
        economy_id=902,
        parent_id=902,
    ),
    entity(
        903, first_year=2010, last_year=2030, discount_rate=100.0, residency_based=False
    ),
    entity(
        904,
        first_year=2012,
        last_year=2150,
        discount_rate=1.0,
        economy_id=999,
        parent_id=905,
    ),
    entity(905, first_year=2009, scenario="low_growth", economy_id=101, parent_id=904),
    entity(
        906, first_year=2009, projection_year=2023, scenario="baseline", economy_id=901
    ),
    entity(
        -7, first_year=None, projection_year=None, scenario="weak_currency", parent_id=1
    ),
    entity(
        2**62, first_year=2011, last_year=2033, scenario="export_slump", parent_id=905
    ),
    entity(911, projection_year=2018, parent_id=12345),
    entity(912, discount_rate=NAN, parent_id=911),
    entity(913, last_year=2**31 - 1, scenario="low_growth", parent_id=912),
]
NON_REPORTING_ENTITY = entity(920, scenario="low_growth", parent_id=912)
REPORTING_ENTITY_IDS = [row["entity_id"] for row in EDGE_CASE_ENTITIES[:9]] + [999]

FIXED_ROWS = {
    "instruments": [
        make.instrument(
            "ODD_CURRENCY", 1.0, 0, 5, currency="XX", creditor_group="NEW_COM"
        ),
        make.instrument("ODD_RATE", INF, 0, 5, creditor_group="NEW_COM"),
        make.instrument("ODD_GRACE", 1.0, None, 5, creditor_group="NEW_COM"),
        make.instrument(
            "ODD_PROFILE", 1.0, 0, 5, profile_name="nowhere", creditor_group="NEW_OB"
        ),
        make.instrument(
            "ODD_BLANK", 1.0, 0, 5, profile_name="blank", creditor_group="NEW_OB"
        ),
        make.instrument(
            "ODD_ROUGH", 3.0, 1, 6, profile_name="rough", creditor_group="NEW_OB"
        ),
        make.instrument(
            "ODD_LONG", -0.5, 2, 502, profile_name="", creditor_group="NEW_MULTI"
        ),
        make.instrument(
            "ODD_SHARED", 2.0, 0, 3, sub_group="NEW_PC", creditor_group="new_com"
        ),
        make.local_instrument(
            "ODD_ABROAD", 0, 2, is_external=True, creditor_group="NEW_COM"
        ),
        make.local_instrument(
            "ODD_BOND", 1, 4, profile_name="nowhere", creditor_group=""
        ),
    ],
    "repayment_profiles": [
        {"profile_name": "blank", "pct_by_age": None},
        {
            "profile_name": "rough",
            "pct_by_age": [10.0, NAN, -5.0, None, 60.0, INF, 70.0],
        },
        {"profile_name": "", "pct_by_age": [0.0, 100.0]},
    ],
    "series_catalog": [],
    "economies": [
        {"economy_id": 901, "pv_gdp_limit": -INF, "service_exports_limit": 1.0},
        {"economy_id": 902, "region_name": "all", "pv_gdp_limit": 900.0},
    ],
}
BORROWING_INSTRUMENT_CODES = [
    *INSTRUMENTS,
    *(row["instrument"] for row in FIXED_ROWS["instruments"]),
    "?",
    None,
]


def write_with_edge_cases(source_dir: str, target_dir: str, seed: int = 7) -> None:
    """Copy the tables from `source_dir` to `target_dir`, adding edge-case rows."""
    rng = random.Random(seed)
    extra_rows = {
        **FIXED_ROWS,
        "entity_params": [*EDGE_CASE_ENTITIES, NON_REPORTING_ENTITY],
        "series_cells": _add_duplicates(rng, _random_cells(rng)),
        "disbursements": _add_duplicates(
            rng, _random_rows(rng, make.tranche, BORROWING_INSTRUMENT_CODES, 4)
        ),
        "old_service": _add_duplicates(
            rng, _random_rows(rng, make.payment, [*CREDITORS, None], 5)
        ),
        "rate_quotes": _add_duplicates(rng, _random_quotes(rng)),
        "input_sheets": _add_duplicates(rng, _random_sheets(rng)),
        "loan_offers": _random_offers(rng),
        "distress_labels": [],
    }
    for name in SCHEMAS:
        rows = (
            pq.read_table(table_path(source_dir, name)).to_pylist() + extra_rows[name]
        )
        rng.shuffle(rows)
        pq.write_table(make.arrow_table(name, rows), table_path(target_dir, name))


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_amount(
    rng: random.Random, low: float = 20, high: float = 90
) -> float | None:
    amount = round(rng.uniform(low, high), 2)
    edge_cases = [None, NAN, INF, -INF, 0.0, -amount]
    return rng.choice(edge_cases) if rng.random() < 0.08 else amount


def _random_year(rng: random.Random) -> int | None:
    edge_cases = [None, 20, 1899, 2201, 2**31 - 1]
    return rng.choice(edge_cases) if rng.random() < 0.05 else rng.randint(2016, 2028)


def _random_cells(rng: random.Random) -> list[dict]:
    rows = []
    for entity_id in REPORTING_ENTITY_IDS:
        for code in [*SERIES_CODES, "ngdpd", " BX", "", None]:
            if entity_id % 2 and rng.random() < 0.08:
                continue
            low, high = (9, 11) if code in FX_CODES else (70, 90)
            for year in [
                *range(2007, rng.randint(2022, 2032)),
                _random_year(rng),
                _random_year(rng),
            ]:
                scale = 1000 if code not in FX_CODES and rng.random() < 0.003 else 1
                metadata = {
                    "entity_id": entity_id,
                    "reported_at": day(rng.randint(0, 3) / 2),
                }
                amount = _random_amount(rng, low * scale, high * scale)
                rows.append(make.cell(code, year, amount, **metadata))
    filtered_rows = [
        row for row in rows if (row["entity_id"], row["series_code"]) != (905, "ENDE")
    ]
    return [
        *filtered_rows,
        make.cell(None, None, None, entity_id=902, reported_at=day(1827)),
    ]


def _random_rows(
    rng: random.Random, make_row, codes: list, max_per_code: int
) -> list[dict]:
    return [
        make_row(code, _random_year(rng), _random_amount(rng), entity_id=entity_id)
        for entity_id in REPORTING_ENTITY_IDS
        for code in codes
        for _ in range(rng.randint(0, max_per_code))
    ]


def _random_quotes(rng: random.Random) -> list[dict]:
    rates = [None, NAN, -1.5, 0.0, 2.25, 4.0, 6.5, 8.0, 11.0, 15.0]
    rows = [
        make.quote(code, year, rng.choice(rates), entity_id=entity_id)
        for entity_id in REPORTING_ENTITY_IDS
        for code in [*LOCAL_INSTRUMENTS, "ODD_ABROAD", "ODD_BOND", "NEW_IMF", None]
        for year in (2020, _random_year(rng), _random_year(rng))
    ]
    return [*rows, make.quote("New_dom_tbill_lc", 2021, -100.0, entity_id=902)]


def _random_offers(rng: random.Random) -> list[dict]:
    values_by_column = {
        "entity_id": REPORTING_ENTITY_IDS,
        "lender": ["Alba Bank", " alba bank ", "ÉTOILE Fund", "", "  ", None],
        "draw_year": [2020, 2020, 2020, 2021, 2024, 2019, None],
        "amount": [50.0, 50.0, 50.0, 75.0, 75.0, 75.0, 0.0, INF, None],
        "rate": [0.0, 2.0, 2.0, 2.0, 5.0, 100.0, NAN, -1.0],
        "fee_pct": [None, None, None, 0.0, 1.5, 50.0, NAN],
        "grace": [0, 0, 0, 2, 2, 2, -1, None],
        "maturity": [1, 3, 8, 8, 8, 100, 101],
        "profile_name": [None, None, None, "", "rough", "blank", "thirds", "nowhere"],
        "is_signed": [True, False, None],
    }
    return [
        make.offer(
            **{
                column: rng.choice(values)
                for column, values in values_by_column.items()
            }
        )
        for _ in range(2500)
    ]


def _random_sheets(rng: random.Random) -> list[dict]:
    malformed_texts = [
        None,
        "",
        "\n\r\n",
        "name",
        "name,2020,2020\nGE,1,2",
        "name,20\nGE,1",
        'a"b,2020',
    ]
    texts = [*malformed_texts, "name,2020", "\N{BYTE ORDER MARK}\r\n,2021\r\nGE,5\r"]
    rows = [make.sheet(text, entity_id=902, received_at=day(9)) for text in texts]
    for entity_id in REPORTING_ENTITY_IDS:
        for _ in range(2):
            metadata = {"entity_id": entity_id, "received_at": day(rng.randint(0, 1))}
            rows.append(make.sheet(_random_sheet_text(rng), **metadata))
    return rows


def _random_sheet_text(rng: random.Random) -> str:
    years = rng.sample(range(2016, 2027), 11)
    edge_case_cells = [
        "",
        "n/a",
        "NaN",
        "1e999",
        '"1,234.5"',
        "1d",
        "0x1F",
        ' " 9.5 " ',
        "+1.1E1",
        "9.",
    ]
    lines = [
        ",1,2",
        '"GE,1',
        'G"E,1',
        '"a ""b"", c",3',
        "GE" + ",7" * 12,
        "BX ,1,2,3",
        "  ",
    ]
    for code in (*SERIES_CODES, *CREDITORS, *INSTRUMENTS):
        cells = [
            (
                rng.choice(edge_case_cells)
                if rng.random() < 0.05
                else f"{rng.uniform(9, 11):.2f}"
            )
            for _ in range(rng.choice([0, 6, *[11] * 20]))
        ]
        if rng.random() > 0.002:
            lines.append(",".join([code, *cells]))
    rng.shuffle(lines)
    header = ",".join(["name", *map(str, years)])
    return rng.choice(["\n", "\r\n", "\n\n"]).join([header, *lines])
