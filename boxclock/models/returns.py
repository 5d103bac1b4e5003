"""Forecast empty container returns per port."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

# Weekly decay factor for a port's exponentially weighted volume.
_WEEKLY_DECAY = 0.8

# Prior strength: the number of returns at which a port's own weekday profile and the pooled one have equal weight.
_PRIOR_RETURNS = 2000


def forecast_returns(
    events: DataFrame, ports: DataFrame, first_day: date, weeks: int = 2
) -> DataFrame:
    """Return forecast and actual gate-ins per port and day, training only on events before ``first_day``.

    The forecast is the port's exponentially weighted weekly volume, distributed over the week by its
    weekday profile. For small ports, the profile is shrunk towards the pooled profile of all ports.
    """
    by_weekday = (
        events.filter("event_type = 'GTIN'")
        .selectExpr(
            "port_code", f"datediff(to_date(event_ts), DATE '{first_day}') AS day"
        )
        .selectExpr("port_code", "pmod(day, 7) AS weekday", "floor(day / 7) AS week")
        .groupBy("port_code", "weekday")
        .agg(
            expr("count_if(week < 0) AS past"),
            expr(
                f"sum(IF(week < 0, {1 - _WEEKLY_DECAY} * pow({_WEEKLY_DECAY}, -1 - week), 0)) AS recent"
            ),
            array(*(expr(f"count_if(week = {week})") for week in range(weeks))).alias(
                "actuals"
            ),
        )
    )
    port_window = Window.partitionBy("port_code")
    weekday_window = Window.partitionBy("weekday")
    return (
        ports.selectExpr("port_code", "explode(sequence(0, 6)) AS weekday")
        .join(by_weekday, ["port_code", "weekday"], "left")
        .fillna(0, ["past", "recent"])
        .withColumn("pooled", F.sum("past").over(weekday_window) + 1)
        .withColumn(
            "weight",
            col("past")
            + _PRIOR_RETURNS * col("pooled") / F.sum("pooled").over(port_window),
        )
        .withColumn(
            "forecast_returns",
            F.sum("recent").over(port_window)
            * col("weight")
            / F.sum("weight").over(port_window),
        )
        .withColumn("week", expr(f"explode(sequence(0, {weeks - 1}))"))
        .selectExpr(
            "port_code",
            f"date_add(DATE '{first_day}', 7 * week + weekday) AS forecast_date",
            "coalesce(actuals[week], 0) AS actual_returns",
            "round(forecast_returns, 6) AS forecast_returns",
        )
    )
