"""Predict the duration of a charge period, using only features available when it starts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ln

from boxclock.functions.dates import date_literal
from boxclock.layers.charges import DEMURRAGE, DETENTION, DETENTION_FREE_DAYS
from boxclock.models.effects import fit_effects
from boxclock.sources.folders import materialize

_START_ATTRIBUTES = (
    "container_no",
    "cycle_no",
    "customer_id",
    "port_code",
    "container_type",
    "start_date",
)
_START_WEEKDAY_SQL = "string(weekday(start_date)) AS start_weekday"


def predict_late_returns(charges: DataFrame, score_from: date) -> DataFrame:
    """Predict the probability that each detention starting on or after ``score_from`` exceeds its free time.

    The model is trained on detentions whose free time expired before that day. The output includes the actual outcome.
    """
    labelled = materialize(
        charges.filter(
            f"charge_type = '{DETENTION}' AND datediff(as_of_date, start_date) >= {DETENTION_FREE_DAYS}"
        )
        .selectExpr(
            *_START_ATTRIBUTES,
            _START_WEEKDAY_SQL,
            f"charge_days > {DETENTION_FREE_DAYS} AS is_late",
        )
        .withColumn("outcome", col("is_late").cast("double"))
    )
    train_df = labelled.filter(
        col("start_date")
        < date_literal(score_from - timedelta(days=DETENTION_FREE_DAYS))
    )
    model = fit_effects(
        train_df,
        "outcome",
        ["customer_id", "container_type", "start_weekday"],
        default=0.5,
    )
    return model.predict(
        labelled.filter(col("start_date") >= date_literal(score_from))
    ).selectExpr(
        "container_no",
        "cycle_no",
        "customer_id",
        "is_late",
        "round(least(greatest(prediction, 0), 1), 6) AS late_probability",
    )


def predict_terminal_stays(charges: DataFrame, score_from: date) -> DataFrame:
    """Predict terminal dwell days for each discharge on or after ``score_from``, alongside the days elapsed so far.

    The model is trained on stays that ended before that day. It fits log duration, whose mean is
    close to the median, the optimal prediction under absolute error.
    """
    stays = materialize(
        charges.filter(col("charge_type") == DEMURRAGE).selectExpr(
            *_START_ATTRIBUTES, _START_WEEKDAY_SQL, "is_open", "charge_days"
        )
    )
    train_df = stays.filter(
        f"NOT is_open AND date_add(start_date, charge_days - 1) < DATE '{score_from}'"
    ).withColumn("log_days", ln("charge_days"))
    model = fit_effects(
        train_df,
        "log_days",
        ["port_code", "customer_id", "container_type", "start_weekday"],
        default=0.0,
    )
    return model.predict(
        stays.filter(col("start_date") >= date_literal(score_from))
    ).selectExpr(
        "container_no",
        "cycle_no",
        "port_code",
        "is_open",
        "charge_days",
        "greatest(round(exp(prediction)), 1) AS predicted_days",
    )
