"""Record each run's charge changes in a ledger, so billing can consume them without diffing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from boxclock.layers.catalog import read_stored_charges
from boxclock.operators.rows import union_by_name
from boxclock.schema import CHARGE_LEDGER, TRIPS
from boxclock.sources.warehouse import Transaction, Warehouse

_RUN_NUMBER = "etl.run_no"
_LEDGER_KEY = ("container_no", "booking_ref", "charge_type", "customer_id")


def start_run(transaction: Transaction) -> None:
    """Increment ``run_no`` for subsequent entries. A run is one batch transform or one streaming micro-batch."""
    transaction.set_mark(_RUN_NUMBER, _get_run_number(transaction) + 1)


def enable_ledger(warehouse: Warehouse) -> None:
    """Enable the ledger, posting the stored charges as opening balances so entries always sum to the charges."""
    if not warehouse.has(CHARGE_LEDGER):
        with warehouse.log.step(
            "dw.open_charge_ledger"
        ) as step, warehouse.transaction() as transaction:
            charges = read_stored_charges(warehouse)
            entry_count = post_changes(
                transaction, charges.limit(0), charges, step.run_id
            )
            step.count(entry_count, entry_count)


def reverse_all_charges(transaction: Transaction, run_id: int) -> None:
    """Preserve the ledger, if enabled, across a reset: keep its entries and post a reversal for every charge."""
    warehouse = transaction.warehouse
    if warehouse.has(CHARGE_LEDGER):
        charges = read_stored_charges(warehouse)
        post_changes(transaction, charges, charges.limit(0), run_id)
        transaction.set_mark(_RUN_NUMBER, _get_run_number(transaction))


def post_changes(
    transaction: Transaction,
    old_charges: DataFrame,
    new_charges: DataFrame,
    run_id: int,
) -> int:
    """Append an entry per changed amount. A reassigned charge credits the old customer and debits the new one."""
    amounts = union_by_name(
        old_charges.selectExpr(*_LEDGER_KEY, "charge_usd AS old_usd"),
        new_charges.selectExpr(*_LEDGER_KEY, "charge_usd AS new_usd"),
    )
    # Keys are unique on each side, so partial aggregation before the shuffle would only widen the rows.
    entries = (
        amounts.repartition(*TRIPS.key)
        .groupBy(*_LEDGER_KEY)
        .agg(
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in ("old_usd", "new_usd")
            )
        )
        .filter("old_usd <> new_usd")
        .selectExpr(
            "*",
            "new_usd - old_usd AS change_usd",
            f"{_get_run_number(transaction)} AS run_no",
            f"{run_id} AS run_id",
        )
    )
    return transaction.append(CHARGE_LEDGER, entries).rows


def _get_run_number(transaction: Transaction) -> int:
    return transaction.marks.get(
        _RUN_NUMBER, transaction.warehouse.mark(_RUN_NUMBER, 0)
    )
