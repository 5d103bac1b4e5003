"""Test estimates against exact values, and models against held-out outcomes and simple baselines."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from boxclock.definitions import build_definition_sql
from boxclock.layers.catalog import open_layers
from boxclock.models import queries as models
from boxclock.models.open_exposure import backtest
from boxclock.models.clusters import FEATURES, cluster_customers
from boxclock.operators.rows import constant_rows
from tests.support import make_event, collect_rows, run_sql, small_fleet, write_tables


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["awkward", "large"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_sql_to_pandas(folder, sql):
    columns, rows = run_sql(folder, build_definition_sql("wanted", wanted=sql))
    return pd.DataFrame(rows, columns=list(columns))


@pytest.mark.parametrize("days", [[3], [3, 3], [3, 9], [3, 3, 3, 3, 9]])
def test_one_cluster_per_distinct_feature_vector_when_fewer_than_k(spark, days):
    features_df = constant_rows(
        spark, dict.fromkeys(FEATURES, "double"), [(4, value, 0.5) for value in days]
    )
    clusters = [
        cluster_no
        for (cluster_no,) in collect_rows(cluster_customers(features_df), "cluster_no")
    ]
    assert len(clusters) == len(days)
    assert len(set(clusters)) == len(set(days))


@pytest.mark.parametrize("scale, share_of_error", [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_forecast_outperforms_recent_mean_baseline(
    spark, data_dir, scale, share_of_error
):
    folder = str(data_dir / scale)
    returns = run_sql_to_pandas(
        folder,
        "SELECT port_code, event_ts::DATE::VARCHAR AS day FROM staged_events WHERE event_type = 'GTIN'",
    )
    forecast = models.empty_return_forecast(spark, folder).toPandas()
    assert len(forecast) == 14 * len(run_sql_to_pandas(folder, "FROM staged_ports"))
    actual_counts = Counter(zip(returns.port_code, returns.day))
    assert list(forecast.actual_returns) == [
        actual_counts[key]
        for key in zip(forecast.port_code, forecast.forecast_date.astype(str))
    ]
    recent_mean = forecast.port_code.map(
        returns[
            returns.day.between("2026-05-04", "2026-05-31")
        ].port_code.value_counts()
        / 28
    )
    errors = [
        np.linalg.norm(prediction - forecast.actual_returns)
        for prediction in (forecast.forecast_returns, recent_mean.fillna(0))
    ]
    assert errors[0] < share_of_error * errors[1]


def test_models_have_no_data_leakage_from_prediction_period(spark, tmp_path):
    moves = [
        ("DISC", "2026-05-02 10:00:00"),
        ("GTOT", "2026-05-20 10:00:00"),
        ("GTIN", "2026-06-03 10:00:00"),
    ]
    folder = write_tables(
        tmp_path,
        events=[make_event(n, f"E{n}", *move) for n, move in enumerate(moves)],
        **small_fleet(),
    )
    assert collect_rows(
        models.late_return_prediction(spark, folder), "is_late", "late_probability"
    ) == [(True, 0.5)]
    assert collect_rows(
        models.terminal_stay_prediction(spark, folder), "charge_days", "predicted_days"
    ) == [(19, 1.0)]
    forecast_df = models.empty_return_forecast(spark, folder)
    assert collect_rows(forecast_df, "actual_returns", "forecast_returns") == [
        (0, 0)
    ] * 13 + [(1, 0)]
    assert models.customer_behaviour_clusters(spark, folder).isEmpty()


def test_projection_infers_missing_scan_from_later_container_event(spark, tmp_path):
    moves = [
        ("QUICK", "DISC", "01-01"),
        ("QUICK", "GTOT", "01-02"),
        ("SLOW", "DISC", "01-10"),
        ("SLOW", "GTOT", "01-19"),
        ("LOST", "DISC", "02-01"),
        ("WAITING", "DISC", "02-23"),
    ]
    events = [
        make_event(n, f"E{n}", event_type, f"2026-{day} 10:00:00", booking_ref=booking)
        for n, (booking, event_type, day) in enumerate(moves)
    ]
    events.append(
        make_event(9, "E9", "LOAD", "2026-02-28 10:00:00", container_no="TANK1")
    )
    projection_df = models.open_exposure_projection(
        spark, write_tables(tmp_path, events=events, **small_fleet())
    )
    columns = (
        "booking_ref",
        "seen_since",
        "accrued_usd",
        "usd_if_scan_lost",
        "usd_if_still_out",
        "projected_usd",
    )
    # The closed charges lasted 2 days (free) and 10 days (200 USD); the container was next seen 8 and 13 days later.
    # The 10-day duration is smoothed over days 8 to 12 with weights 2 : 3 : 7 : 3 : 2, for a mean cost of 3680 / 17.
    # LOST is next seen on day 23, which matches only the second charge. WAITING is on day 6, before most of the probability mass.
    assert collect_rows(projection_df.where("charge_type = 'DEMURRAGE'"), *columns) == [
        ("LOST", True, 1640, Decimal("196.89"), 1640, 200),
        ("WAITING", False, 40, 0, Decimal("216.47"), 200),
    ]


def test_projection_outperforms_accrued_amount_on_held_out_scans(spark, data_dir):
    layers = open_layers(
        spark, str(data_dir / "sf0.01"), "port", "customer"
    ).resolved_once()
    is_held_out = "event_type = 'GTIN' AND crc32(booking_ref) % 20 = 0"
    observed_df = layers.facts.where(f"({is_held_out}) IS NOT TRUE")
    backtest_df = backtest(
        observed_df, layers.as_of, layers.price_bands, layers.charges
    )
    mae_exprs = (
        f"avg(abs(true_usd - {prediction}))"
        for prediction in ("projected_usd", "double(accrued_usd)", "0D")
    )
    held_out_count, projected_mae, accrued_mae, zero_baseline_mae = (
        backtest_df.selectExpr("count(true_usd)", *mae_exprs).first()
    )
    assert held_out_count > 300 and projected_mae < 0.8 * min(
        accrued_mae, zero_baseline_mae
    )


def test_hindsight_compares_past_projection_with_actual_charge(spark, tmp_path):
    events = [
        make_event(1, "E1", "DISC", "2026-03-01 10:00:00"),
        make_event(2, "E2", "GTOT", "2026-03-12 10:00:00"),
    ]
    folder = write_tables(tmp_path, events=events, **small_fleet())
    backtest_df = models.open_exposure_hindsight(spark, folder, days_back=5)
    assert collect_rows(backtest_df) == [("BOX1", "B1", "DEMURRAGE", 80, 360, 80)]
