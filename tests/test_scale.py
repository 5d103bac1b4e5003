"""Tests for query plans when no table is small enough to broadcast and one hot key holds a third of the rows."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id
from boxclock.layers.catalog import Layers
from boxclock.layers.facts import with_container_version, with_customer
from boxclock.layers.staging import judge_deliveries, judge_events, stage_events
from boxclock.models.effects import fit_effects
from boxclock.operators.lookups import SMALL_INPUT_BYTES_CONF, Salting, with_keys_in
from boxclock.operators.pairs import less_than_join
from boxclock.schema import REJECTED_EVENTS, STAGED_EVENTS
from boxclock.sources.folders import materialize
from boxclock.sources.raw import RawFolder
from tests.support import collect_rows, settings, sorted_rows

LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_BYTES_CONF: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return RawFolder(spark, str(data_dir / "sf0.01"))


def with_hot_keys(events, **hot_keys):
    columns = (
        (
            f"IF(raw_id % 3 = 0, {hot_keys[name]}, {name}) AS {name}"
            if name in hot_keys
            else name
        )
        for name in events.columns
    )
    return materialize(events.selectExpr(*columns).repartition(8))


def final_plan(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def metric_total(df, node_prefix, metric):
    """Execute the query and sum a metric over the plan nodes whose name starts with `node_prefix`."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    total = 0
    nodes = [execution.executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith(node_prefix):
            total += node.metrics().apply(metric).value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


def event_ids(spark, *range_args):
    return materialize(
        spark.range(*range_args, numPartitions=8).selectExpr(
            "format_string('EV%07d', id) AS event_id"
        )
    )


def test_batch_shuffle_size_is_stable_with_10x_history(spark):
    batch_df = event_ids(spark, 0, 10_000_000, 1999)
    with settings(spark, LARGE_INPUT_SETTINGS):
        matched_dfs = [
            with_keys_in(event_ids(spark, size), batch_df, ["event_id"])
            for size in (50_000, 500_000)
        ]
        small_history_bytes, large_history_bytes = (
            metric_total(df, "Exchange", "shuffleBytesWritten") for df in matched_dfs
        )
        assert [df.count() for df in matched_dfs] == [26, 251]
    assert large_history_bytes < 1.2 * small_history_bytes


def test_history_scan_is_pruned_to_batch_key_ranges(spark):
    batch_df = event_ids(spark, 399_000, 401_000).union(event_ids(spark, 17, 18))
    with settings(spark, LARGE_INPUT_SETTINGS):
        matched_df = with_keys_in(event_ids(spark, 400_000), batch_df, ["event_id"])
        assert metric_total(matched_df, "Scan", "numOutputRows") < 60_000
        assert matched_df.count() == 1001


def test_less_than_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        materialize(
            spark.range(600).selectExpr(
                "'hot' AS key", f"{value}L AS {side}", f"id AS {side}_id"
            )
        )
        for side, value in (("low", 0), ("high", 1))
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        joined_df = less_than_join(
            left_df, right_df, ["key"], "low", "high", bits="1", tile_rows=50
        )
        partition_counts = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_counts) == 600 * 600 and max(partition_counts) < 0.1 * sum(
        partition_counts
    )


def test_prediction_distributes_largest_account_across_partitions(spark):
    df = materialize(
        spark.range(30_000).selectExpr(
            "string(IF(id % 3 = 0, 0, id)) AS account", "double(id) AS days"
        )
    )
    with settings(spark, LARGE_INPUT_SETTINGS | {"spark.sql.adaptive.enabled": False}):
        predictions_df = fit_effects(df, "days", ["account"], default=0.0).predict(df)
        rows = collect_rows(predictions_df, spark_partition_id(), "prediction")
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 0.1 * len(
        rows
    )


@pytest.mark.parametrize("hot_id", ["'EV1'", "NULL"])
def test_heavily_duplicated_event_id_does_not_skew_partitions(
    spark, raw, warehouse, hot_id
):
    events = with_hot_keys(raw.events(), event_id=hot_id)
    history = {
        "staged": warehouse.read(STAGED_EVENTS),
        "rejected": warehouse.read(REJECTED_EVENTS),
    }
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert "row_number(), 1, Partial" in final_plan(stage_events(events))
    for validate in (judge_events, partial(judge_deliveries, **history)):
        with settings(
            spark, {SMALL_INPUT_BYTES_CONF: 0, "spark.sql.adaptive.enabled": False}
        ):
            rows = collect_rows(
                validate(events), "raw_id", "reject_reason", spark_partition_id()
            )
        assert (
            max(Counter(partition_id for *_, partition_id in rows).values())
            < 1.2 * len(rows) / 8
        )
        with settings(spark, {SMALL_INPUT_BYTES_CONF: 1 << 30}):
            assert [row[:2] for row in rows] == collect_rows(
                validate(events), "raw_id", "reject_reason"
            )


@pytest.mark.parametrize(
    "hot",
    [
        {"container_no": "'XXXU0000002'"},
        {"booking_ref": "NULL"},
        {"booking_ref": "'BK4000000081'"},
    ],
)
def test_salting_distributes_hot_key_without_aqe(spark, raw, hot):
    layers = Layers(raw)
    events = with_hot_keys(layers.staged_events, **hot)

    def join_dimension():
        if "container_no" in hot:
            return with_container_version(
                events, layers.versions, Salting(events, "event_id")
            )
        return with_customer(
            events,
            layers.reference("shipment"),
            layers.dimension("customer"),
            Salting(events, "event_id"),
        )

    with settings(spark, LARGE_INPUT_SETTINGS | {"spark.sql.adaptive.enabled": False}):
        rows = join_dimension().withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 0.1 * len(rows)
    assert sorted_rows(row[:-1] for row in rows) == collect_rows(join_dimension())


def test_all_lookup_joins_let_aqe_split_skew_missed_by_sampling(spark, raw):
    layers = Layers(raw)
    events = with_hot_keys(
        layers.staged_events,
        container_no="'C1'",
        booking_ref="'B1'",
        voyage_no="'V1'",
        port_code="'P1'",
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan = final_plan(layers.resolve(events))
    lookup_joins = [line for line in plan.splitlines() if "LeftOuter" in line]
    assert len(lookup_joins) == 4
    assert all("skew=true" in line for line in lookup_joins)


def test_joins_to_small_tables_do_not_shuffle_events(spark, raw):
    layers = Layers(raw, lookups=["port", "vessel"])
    events = with_hot_keys(layers.staged_events)
    assert "Exchange hashpartitioning(concat(" not in final_plan(layers.resolve(events))


def test_grouping_by_container_preserves_skew_join_optimization(spark, raw):
    layers = Layers(raw, lookups=[])
    events = with_hot_keys(layers.staged_events, container_no="'C1'")
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert "skew=true" in final_plan(layers.trips_of(events))
