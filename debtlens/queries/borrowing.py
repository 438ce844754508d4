"""Queries for new borrowing: terms, foreign and local currency schedules, and aggregates."""

from pyspark.sql import DataFrame, SparkSession

from debtlens.operators import book, fc_debt, lc_debt, ledgers, rates
from debtlens.operators.book import BOOK_COLUMNS
from debtlens.operators.fc_debt import FC_MEASURES
from debtlens.operators.lc_debt import LC_MEASURES
from debtlens.plans import publications
from debtlens.plans.instruments import build_instrument_series
from debtlens.plans.model import DebtModel
from debtlens.session import new_work_folder
from debtlens.sources.tables import Inputs

_LOAN_KEY = ("entity_id", "instrument")
_LOAN_YEAR_KEY = (*_LOAN_KEY, "fiscal_year")


def rate_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each locally issued instrument's rate by projected year, forward-filling the last quote."""
    return rates.build_rate_curve(
        DebtModel.from_folder(spark, folder).quoted_instruments
    )


def mean_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each locally issued instrument's mean rate over the first eleven projected years."""
    local_instruments = DebtModel.from_folder(spark, folder).quoted_instruments.where(
        "NOT is_external"
    )
    return local_instruments.selectExpr(*_LOAN_KEY, f"{rates.MEAN_RATE} AS mean_rate")


def compound_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a compound interest index (base 1) from each locally issued instrument's rates."""
    return rates.add_compound_index(rate_curve(spark, folder)).drop("is_quoted")


def instrument_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate, repayment terms and creditor by instrument and entity, and report invalid terms."""
    model = DebtModel.from_folder(spark, folder)
    return publications.check_terms(model, new_work_folder(spark, "terms"))


def route_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """List the instruments each entity draws on, with the currency that determines their schedule."""
    loans = DebtModel.from_folder(spark, folder).loans
    return loans.selectExpr(
        *_LOAN_KEY, "currency", "is_external", "size(drawings) AS years_drawn"
    )


def annual_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the borrowing ledger to net annual and cumulative amounts in each loan's currency."""
    return ledgers.compute_annual_disbursements(
        DebtModel.from_folder(spark, folder).loans
    )


def unit_loan_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the schedule and present value of a loan of 100 per foreign currency instrument."""
    unit_schedules = fc_debt.build_unit_loan_schedules(
        DebtModel.from_folder(spark, folder).terms
    )
    return unit_schedules.select(
        *_LOAN_KEY, "age", "principal", "stock", "interest", "pv"
    )


def profile_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of principal due by repayment profile and loan age."""
    return fc_debt.expand_profiles_by_age(Inputs(spark, folder).repayment_profiles)


def fc_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual principal, interest, stock and present value for each foreign currency loan."""
    return _load_fc_schedule(spark, folder).select(*_LOAN_YEAR_KEY, *FC_MEASURES)


def shift_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Shift foreign currency disbursements to the year repayment starts and the year after it ends."""
    return _load_fc_schedule(spark, folder).select(
        *_LOAN_YEAR_KEY, "disbursement", "starting", "ended"
    )


def fc_pv_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Roll forward each foreign currency loan's present value with debt service and disbursements."""
    return _load_fc_schedule(spark, folder).select(
        *_LOAN_YEAR_KEY, "unit_pv", "drawn_pv", "service", "pv"
    )


def lock_vintage_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each local currency issuance with its interest rate, fixed until maturity."""
    issuances = lc_debt.build_issuances(DebtModel.from_folder(spark, folder).loans)
    return issuances.select(*_LOAN_KEY, "issue_year", "issued", "rate")


def expand_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each local currency issuance to one row per year of its term and flag repayment years."""
    vintage_years = lc_debt.expand_vintage_years(
        lc_debt.build_issuances(DebtModel.from_folder(spark, folder).loans)
    )
    in_repayment = "age > grace AS in_repayment"
    return vintage_years.selectExpr(
        *_LOAN_KEY, "issue_year", "fiscal_year", "age", in_repayment
    )


def lc_vintage_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each local currency issuance's schedule in local currency and USD, with present value."""
    return _load_lc_vintages(spark, folder).select(
        *_LOAN_KEY,
        *(
            "issue_year",
            "fiscal_year",
            "rate",
            "principal_lcu",
            "stock_lcu",
            "interest_lcu",
        ),
        *("principal_usd", "interest_usd", "stock_usd", "npv_usd", "pv_usd"),
    )


def lc_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annual schedule of each local currency loan, summed across vintages."""
    return _load_lc_schedule(spark, folder).select(*_LOAN_YEAR_KEY, *LC_MEASURES)


def sum_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each local currency loan's USD debt service and present value, uncapped and capped at par."""
    return _load_lc_schedule(spark, folder).select(
        *_LOAN_YEAR_KEY, "service_usd", "npv_usd", "pv_usd"
    )


def local_debt_dollar_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annual USD cost of each local currency loan for comparison with foreign loans."""
    return lc_debt.dollar_cost(_load_lc_vintages(spark, folder))


def new_debt_book(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the debt book of all new borrowing in USD, by loan and year."""
    model = DebtModel.from_folder(spark, folder)
    return publications.publish_book(model, new_work_folder(spark, "book"))


def union_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Union both schedule types, including disbursements in loan currency and at present value."""
    return DebtModel.from_folder(spark, folder).book.select(
        *BOOK_COLUMNS, "drawn", "drawn_pv"
    )


def creditor_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the five new borrowing measures by loan, subgroup and creditor group."""
    return book.creditor_rollup(DebtModel.from_folder(spark, folder).book)


def measures_to_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the five measures of each declared loan, subgroup, group and total into panel columns."""
    return DebtModel.from_folder(spark, folder).series(*book.NEW_DEBT_SERIES)


def new_debt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals of new foreign loans and new long-term external debt under the entity's debt basis."""
    return _totals(spark, folder, "new_ext", "new_mlt")


def new_external_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total of new multilateral, official bilateral and commercial loans."""
    return _totals(spark, folder, "new_ext")


def new_mlt_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total of new foreign loans and locally issued bonds classified as external."""
    return _totals(spark, folder, "new_mlt")


def instrument_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Return four selected (instrument, schedule column) pairs as panel series."""
    return build_instrument_series(
        DebtModel.from_folder(spark, folder),
        com1_service=("NEW_COM1", "service"),
        fc_bond_pv=("New_dom_4_7_fc", "pv"),
        bill_interest_lcu=("New_dom_tbill_lc", "interest_lcu"),
        long_bond_stock_lcu=("New_dom_7_lc", "stock_lcu"),
    )


def refinancing_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual rollover, currency and cost metrics for each entity's new debt."""
    return book.refinancing_risk(DebtModel.from_folder(spark, folder).book)


def _load_fc_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return fc_debt.build_fc_schedule(DebtModel.from_folder(spark, folder).loans)


def _load_lc_schedule(spark: SparkSession, folder: str) -> DataFrame:
    model = DebtModel.from_folder(spark, folder)
    return lc_debt.lc_schedule(model.loans, model.exchange_rates)


def _load_lc_vintages(spark: SparkSession, folder: str) -> DataFrame:
    model = DebtModel.from_folder(spark, folder)
    return lc_debt.build_lc_vintage_schedules(model.loans, model.exchange_rates)


def _totals(spark: SparkSession, folder: str, *nodes: str) -> DataFrame:
    return DebtModel.from_folder(spark, folder).projected(
        *book.get_node_series_names(*nodes)
    )
