"""The debt book (all new borrowing, in USD) and its aggregations over the creditor hierarchy."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.codes import EXTERNAL_GROUPS, INSTRUMENTS, LOCAL_GROUPS, SUB_GROUPS
from debtlens.functions.scalar import let, literal, is_in, percent
from debtlens.operators.formulas import get_analysis_keys, derive_columns
from debtlens.operators.joins import by_entity, union_entity_tables
from debtlens.operators.panel import PANEL_KEY

# The five loan measures, mapped to their panel column suffixes.
MEASURES = {
    "disbursement": "",
    "interest": "_int",
    "principal": "_dp",
    "pv": "_pv",
    "stock": "_nom",
}
_LABEL_COLUMNS = ("currency", "sub_group", "creditor_group")
BOOK_COLUMNS = ("entity_id", "instrument", "fiscal_year", *_LABEL_COLUMNS, *MEASURES)

# Minimum debt for computing ratios. The last digit keeps six-decimal values off the boundary.
NEGLIGIBLE_DEBT = 0.0100005

_MAX_WIDE_AGG_SERIES = 64

_IS_EXTERNAL_LOAN = is_in("creditor_group", EXTERNAL_GROUPS)
_IS_EXTERNAL_MLT = f"""({_IS_EXTERNAL_LOAN} OR creditor_group = 'New_dom_nr_fc'
    OR creditor_group = IF(residency_based, 'New_dom_nr_lc', 'New_dom_fc'))"""

# Maps each creditor hierarchy level's label expression to its declared labels. The two totals are
# external loans, and all medium- and long-term debt that is external by the entity's definition.
_HIERARCHY_LEVELS = {
    "instrument": INSTRUMENTS,
    "sub_group": SUB_GROUPS,
    "creditor_group": EXTERNAL_GROUPS + LOCAL_GROUPS,
    f"IF({_IS_EXTERNAL_LOAN}, 'NEW_EXT', NULL)": ("NEW_EXT",),
    f"IF({_IS_EXTERNAL_MLT}, 'NEW_MLT', NULL)": ("NEW_MLT",),
}
_NODES = {node: label for label, nodes in _HIERARCHY_LEVELS.items() for node in nodes}
_LABEL_BY_NODE = {**_NODES, "FC": "currency", "LC": "currency"}

# Maps each panel series derived from the book to its node and the book column to sum. All are in
# USD except per-instrument disbursements, which are inputs and keep their original currency.
NEW_DEBT_SERIES = {
    **{
        node.lower() + suffix: (node, m)
        for node in _NODES
        for m, suffix in MEASURES.items()
    },
    **{loan.lower(): (loan, "drawn") for loan in INSTRUMENTS},
    "issue_pv": ("NEW_MLT", "drawn_pv"),
}
# Formulas can also reference the total stock of new loans in foreign or local currency.
BOOK_SERIES = {
    **NEW_DEBT_SERIES,
    "new_fc_stock": ("FC", "stock"),
    "new_lc_stock_lcu": ("LC", "stock_lcu"),
}


def get_node_series_names(*nodes: str) -> list[str]:
    """Return the panel column names of the five measures for each node."""
    return [node + suffix for node in nodes for suffix in MEASURES.values()]


def build_instrument_filter(series_names: Iterable[str]) -> str:
    """Build a SQL predicate for instruments that contribute to the given `BOOK_SERIES`.

    Matches under either the residency-based or the currency-based definition of external debt.
    """
    nodes = dict.fromkeys(BOOK_SERIES[name][0] for name in series_names)
    return f"exists(array(true, false), residency_based -> {' OR '.join(map(_build_node_filter, nodes))})"


def build_debt_book(fc_schedule: DataFrame, lc_schedule: DataFrame) -> DataFrame:
    """Union the foreign and local currency schedules, with measures in USD and nulls as 0.

    `lc_schedule` can be at loan or vintage grain; the book's totals are the same. `drawn` is the
    disbursement in the loan's currency, and `drawn_pv` is its USD present value at disbursement.
    """
    dimensions = [
        *get_analysis_keys(fc_schedule),
        "instrument",
        "fiscal_year",
        *_LABEL_COLUMNS,
        "residency_based",
    ]
    fc_book = fc_schedule.selectExpr(
        *dimensions, *MEASURES, "disbursement AS drawn", "drawn_pv"
    )
    lc_book = lc_schedule.selectExpr(
        *dimensions,
        *(f"nvl({measure}_usd, 0) AS {measure}" for measure in MEASURES),
        "disbursement_lcu AS drawn",
        "drawn_pv",
        "stock_lcu",
    )
    return union_entity_tables(fc_book, lc_book)


def aggregate_by_year(book: DataFrame, series_exprs: Mapping[str, str]) -> DataFrame:
    """Sum the book by analysis and year; `series_exprs` maps output names to expressions to sum."""
    sums = (F.expr(f"sum({expr}) AS `{name}`") for name, expr in series_exprs.items())
    return book.groupBy(*get_analysis_keys(book), "fiscal_year").agg(*sums)


def aggregate_new_debt(
    book: DataFrame, series_names: Sequence[str], num_partitions: int | None = None
) -> tuple[DataFrame, dict[str, str]]:
    """Aggregate the given `BOOK_SERIES` by analysis and year.

    Returns the aggregated DataFrame and a mapping from series name to the SQL that reads it.

    A small number of series get one column each. To avoid a very wide aggregation, larger sets are
    aggregated by node and packed into one array. That path filters out loan years with no nonzero
    values, so a year in which all loans are inactive has no row.
    """
    sources = {name: BOOK_SERIES[name] for name in series_names}
    if len(sources) > _MAX_WIDE_AGG_SERIES:
        return _aggregate_by_node(by_entity(book, num_partitions), sources)
    series_exprs = {
        name: f"IF({_build_node_filter(node)}, {column}, NULL)"
        for name, (node, column) in sources.items()
    }
    return aggregate_by_year(book, series_exprs), {name: name for name in series_names}


def _build_node_filter(node: str) -> str:
    return f"{_LABEL_BY_NODE[node]} = {literal(node)}"


def _aggregate_by_node(
    book: DataFrame, sources: Mapping[str, tuple[str, str]]
) -> tuple[DataFrame, dict[str, str]]:
    nodes, columns = (list(dict.fromkeys(values)) for values in zip(*sources.values()))
    entries_by_label = defaultdict(list)
    for index, node in enumerate(nodes):
        entries_by_label[_LABEL_BY_NODE[node]].append(f"{literal(node)}, {index}")
    node_lookups = ", ".join(
        f"map({', '.join(entries)})[{label}]"
        for label, entries in entries_by_label.items()
    )
    sums_by_node = "map_from_entries(collect_list(struct(node, sums)))"
    zeros = f"array_repeat(0D, {len(columns)})"
    flat_sums = f"flatten(transform(sequence(0, {len(nodes) - 1}), n -> nvl(nodes[n], {zeros})))"
    keys = (*get_analysis_keys(book), "fiscal_year")
    yearly_totals = (
        book.where(" OR ".join(f"{column} != 0" for column in columns))
        .selectExpr(*keys, *columns, f"explode(array({node_lookups})) AS node")
        .where("node IS NOT NULL")
        .groupBy(*keys, "node")
        .agg(F.array(*map(F.sum, columns)).alias("sums"))
        .groupBy(*keys)
        .agg(F.expr(let("nodes", sums_by_node, flat_sums)).alias("sums"))
    )
    return yearly_totals, {
        name: f"sums[{nodes.index(node) * len(columns) + columns.index(column)}]"
        for name, (node, column) in sources.items()
    }


def creditor_rollup(book: DataFrame) -> DataFrame:
    """Sum the five measures by loan, sub-group and group, skipping null labels."""
    unpivot_expr = """stack(3, 'loan', instrument, 'sub_group', sub_group, 'group', creditor_group)
        AS (node_level, node)"""
    return (
        book.selectExpr(*PANEL_KEY, unpivot_expr, *MEASURES)
        .where("node IS NOT NULL")
        .groupBy(*PANEL_KEY, "node_level", "node")
        .agg(*(F.expr(f"sum({measure}) AS {measure}") for measure in MEASURES))
    )


def refinancing_risk(book: DataFrame, min_debt: float = NEGLIGIBLE_DEBT) -> DataFrame:
    """Compute maturity, currency and cost metrics for years where new debt exceeds `min_debt`."""
    totals = {
        "stock": "stock",
        "fc_stock": "IF(currency = 'FC', stock, 0)",
        "principal": "principal",
        "interest": "interest",
    }
    five_year_principal = " + ".join(
        f"lead(principal, {n}, 0D) OVER years" for n in range(1, 6)
    )
    # Principal due in k years is outstanding at k year-ends, including the current one.
    intermediate_formulas = {
        "owed": "nvl(sum(principal) OVER later, 0)",
        "owed_years": "owed + sum(owed) OVER later",
    }
    risk_formulas = {
        "due_next_year": "try_divide(lead(principal, 1, 0D) OVER years, stock)",
        "due_five_years": f"try_divide({five_year_principal}, stock)",
        "mean_years_to_repay": f"IF(owed > {min_debt}, try_divide(owed_years, owed), NULL)",
        "fc_share": "try_divide(fc_stock, stock)",
        "interest_cost": percent("lead(interest) OVER years", "stock"),
    }
    metrics = derive_columns(
        aggregate_by_year(book, totals), intermediate_formulas | risk_formulas
    )
    return metrics.where(f"stock > {min_debt}").select(
        *PANEL_KEY, "stock", *risk_formulas
    )
