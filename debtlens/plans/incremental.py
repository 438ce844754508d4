"""Incrementally refresh published results by recomputing only entities whose inputs changed.

The logs are append-only, so an entity's rows have changed if and only if its row count has. This
also detects late-arriving rows, which a single timestamp watermark would miss. Settings can be
updated or deleted, so they are compared by hash. A change to the reference tables, the definitions
or the selected series triggers a full refresh.
"""

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import literal
from debtlens.indicators import HEADLINE_INDICATORS
from debtlens.operators.joins import KeySet
from debtlens.operators.panel import PANEL_KEY, round_amounts
from debtlens.operators.settings import SETTINGS
from debtlens.plans.definitions import Definitions
from debtlens.plans.model import DebtModel
from debtlens.session import materialize, use_scan_defaults
from debtlens.sources.results import ResultTable
from debtlens.sources.tables import Inputs

# Maps each log table to its row ID column.
LOG_ID_COLUMNS = {
    "series_cells": "revision_id",
    "disbursements": "tranche_id",
    "old_service": "payment_id",
    "rate_quotes": "quote_id",
}

_ARRIVAL_TIME_COLUMNS = {"series_cells": "reported_at", "disbursements": "booked_at"}
_REFERENCE_TABLES = ("instruments", "repayment_profiles", "series_catalog")


def refresh_analysis(
    inputs: Inputs,
    output_folder: str,
    series: Sequence[str] = HEADLINE_INDICATORS,
    definitions: Definitions = Definitions(),
) -> DataFrame:
    """Refresh `series` in `<output_folder>/results` from `inputs` and return the results.

    The first call analyses every entity. Later calls upsert the rows of changed entities and flag
    them `is_refreshed`; rows of entities that can no longer be analysed are deleted.
    `<output_folder>/intake` tracks the input processed for each entity. It is written last, so an
    interrupted call can be retried with the same result.
    """

    def compute_results(selected_inputs: Inputs, is_refreshed: bool) -> DataFrame:
        panel = round_amounts(DebtModel(selected_inputs, definitions).series(*series))
        return panel.selectExpr(*PANEL_KEY, f"{is_refreshed} AS is_refreshed", *series)

    results = ResultTable(inputs.spark, f"{output_folder}/results", key=["entity_id"])
    input_state = ResultTable(
        inputs.spark, f"{output_folder}/intake", key=["entity_id"]
    )
    fingerprint = _fingerprint_shared_inputs(inputs, series, definitions)
    with use_scan_defaults(inputs.spark):
        if not (input_state.is_at(fingerprint) and results.is_at(fingerprint)):
            results.publish(
                compute_results(
                    inputs, is_refreshed=input_state.last_commit() is not None
                ),
                fingerprint,
            )
            input_state.publish(_summarize_entity_inputs(inputs), fingerprint)
            return results.read()
        changed = materialize(
            _find_changed_entities(
                _summarize_entity_inputs(inputs), input_state.read()
            ),
            "changed-entities",
        )
        if not changed.isEmpty():
            refreshed = compute_results(
                filter_entities(inputs, KeySet(changed)), is_refreshed=True
            )
            results.upsert(refreshed, fingerprint, replacing=changed)
            input_state.upsert(changed, fingerprint)
    return results.read()


def filter_as_of(inputs: Inputs, timestamp: str) -> Inputs:
    """Filter out values reported and tranches booked at or after `timestamp`."""
    cutoff = f"TIMESTAMP {literal(timestamp)}"
    filtered_logs = {
        name: getattr(inputs, name).where(f"{arrival_column} < {cutoff}")
        for name, arrival_column in _ARRIVAL_TIME_COLUMNS.items()
    }
    return inputs.replace(**filtered_logs)


def filter_entities(
    inputs: Inputs, entities: KeySet, logs: Sequence[str] = tuple(LOG_ID_COLUMNS)
) -> Inputs:
    """Filter the settings and `logs` to `entities`, which can be a key set of any size."""
    filtered_logs = {
        name: entities.keep(getattr(inputs, name), LOG_ID_COLUMNS[name])
        for name in logs
    }
    return inputs.replace(
        entity_params=entities.keep(inputs.entity_params, "entity_id"), **filtered_logs
    )


def _fingerprint_shared_inputs(
    inputs: Inputs, series: Sequence[str], definitions: Definitions
) -> str:
    """Hash the reference tables, selected series and definitions shared by all entities."""
    row_hashes = (
        getattr(inputs, name).selectExpr(
            f"xxhash64('{name}', to_json(struct(*))) AS row_hash"
        )
        for name in _REFERENCE_TABLES
    )
    (reference_hash,) = (
        reduce(DataFrame.union, row_hashes).selectExpr("bit_xor(row_hash)").first()
    )
    return hashlib.sha256(
        repr([reference_hash, *series, definitions.digest()]).encode()
    ).hexdigest()[:16]


def _summarize_entity_inputs(inputs: Inputs) -> DataFrame:
    def select_tracking_columns(
        table_name: str, hash_expr: str = "bigint(NULL)"
    ) -> DataFrame:
        arrival_expr = _ARRIVAL_TIME_COLUMNS.get(table_name, "timestamp(NULL)")
        return getattr(inputs, table_name).selectExpr(
            "entity_id", f"{arrival_expr} AS at", f"{hash_expr} AS h"
        )

    params = select_tracking_columns(
        "entity_params", f"xxhash64(to_json(struct({', '.join(SETTINGS)})))"
    )
    return (
        reduce(DataFrame.union, map(select_tracking_columns, LOG_ID_COLUMNS), params)
        .groupBy("entity_id")
        .agg(
            F.expr("count(*) AS rows_taken"),
            F.expr("max(h) AS settings_hash"),
            F.expr("max(at) AS taken_until"),
        )
    )


def _find_changed_entities(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return new or changed rows of `current`, plus a null-filled row for each deleted entity."""
    previous = previous.selectExpr(
        "entity_id", "struct(rows_taken, settings_hash) AS was"
    )
    is_unchanged = (
        "rows_taken <=> was.rows_taken AND settings_hash <=> was.settings_hash"
    )
    return (
        current.join(previous, "entity_id", "full")
        .where(f"NOT ({is_unchanged})")
        .drop("was")
    )
