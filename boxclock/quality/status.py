"""Operational status of the nightly run: blocking check failures and the freshness of the charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by

from boxclock.layers.catalog import read_stored_charges
from boxclock.layers.marts import latest_checks
from boxclock.quality.checks import BLOCKING_FAILURE_CONDITION, ERROR
from boxclock.schema import CHECK_RESULTS, TRANSFORM_STEP
from boxclock.sources.warehouse import Warehouse


def get_latest_status(warehouse: Warehouse) -> DataFrame:
    """Return the latest stored check results with the latest pipeline run's status and the charges' as-of date.

    Error checks sort first. This is read-only and runs no checks; it returns no rows if none have ever run.
    """
    transform_runs = warehouse.log.read().filter(col("step_name") == TRANSFORM_STEP)
    return (
        latest_checks(warehouse.read(CHECK_RESULTS))
        .select(
            *(
                "check_no",
                "check_name",
                "severity",
                "failed_rows",
                "threshold",
                "status",
            ),
            expr(BLOCKING_FAILURE_CONDITION).alias("closes_gate"),
            "run_ts",
            transform_runs.agg(max_by("status", "run_id")).scalar().alias("run_status"),
            read_stored_charges(warehouse)
            .agg(F.max("as_of_date"))
            .scalar()
            .alias("charges_as_of"),
        )
        .orderBy(desc("closes_gate"), col("severity") != ERROR, "check_no")
    )
