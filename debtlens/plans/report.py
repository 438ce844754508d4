"""Export each entity's external debt table as wide-format CSV.

As in submitted sheets, there is one row per line item and one column per year.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import finite_or_null, literal, round_to_six_decimals
from debtlens.indicators import macro, get_output_names, sustainability
from debtlens.plans.model import DebtModel
from debtlens.sources import wide_csv
from debtlens.sources.results import ResultTable

_UNALIASED_SERIES = (
    "private_gdp",
    *get_output_names(
        sustainability.DEBT_RATIOS,
        sustainability.DEBT_DYNAMICS,
        sustainability.DEBT_BURDEN,
    ),
    *(
        "pv_ppg",
        "gross_ext_need",
        "base_gdp",
        "real_growth",
        "deflator_growth",
        "depreciation",
    ),
    *(
        "issue_pv",
        *get_output_names(sustainability.KEY_ASSUMPTIONS, macro.GOVERNMENT_REVENUE),
    ),
)
# Maps each report line item to its source series, in output order.
REPORT_LINES = {
    **{name: name for name in _UNALIASED_SERIES},
    "memo_exports": "export_part_per_gdp",
    "memo_transfers": "transfer_inflow_gdp",
    "memo_fdi": "fdi_inflow_gdp",
}


def export_reports(
    model: DebtModel, output_dir: str, line_items: Mapping[str, str] = REPORT_LINES
) -> DataFrame:
    """Publish and return `<output_dir>/reports`, with one `csv_text` value per entity.

    Amounts are rounded to six decimals. Null and non-finite values are left blank.
    """
    value_exprs = ", ".join(f"double({series})" for series in line_items.values())
    rounded = (
        f"transform(array({value_exprs}), amount -> {round_to_six_decimals('amount')})"
    )
    header = "array_join(array_prepend(cast(years.fiscal_year AS ARRAY<STRING>), 'name'), ',')"
    amounts = f"transform(years, year -> string({finite_or_null('year.amounts[n]')}))"
    body = f"""transform(array({", ".join(map(literal, line_items))}),
        (name, n) -> name || ',' || array_join({amounts}, ',', ''))"""
    reports = (
        model.series("projection_year", *dict.fromkeys(line_items.values()))
        .selectExpr(
            "entity_id", "projection_year", "fiscal_year", f"{rounded} AS amounts"
        )
        .groupBy("entity_id", "projection_year")
        .agg(F.expr("sort_array(collect_list(struct(fiscal_year, amounts))) AS years"))
        .selectExpr(
            "entity_id",
            "projection_year",
            rf"array_join(array_prepend({body}, {header}), '\n') || '\n' AS csv_text",
        )
    )
    return ResultTable(model.inputs.spark, f"{output_dir}/reports").publish(reports)


def parse_report_amounts(reports: DataFrame) -> DataFrame:
    """Parse the amounts in exported reports, using the same parser as for submitted sheets."""
    lines = wide_csv.parse_lines(reports, "entity_id")
    return wide_csv.extract_numeric_cells(
        lines, ["entity_id", "projection_year"]
    ).selectExpr(
        "entity_id",
        "code AS line_name",
        "heading AS fiscal_year",
        "amount",
        "heading >= projection_year AS is_projected",
    )
