"""Test on synthetic data that large-input code paths minimize shuffle and storage and match small-input results."""

from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from boxclock import schema
from boxclock.layers.catalog import Layers
from boxclock.layers.facts import (
    with_container_version,
    with_customer,
    with_customer_and_version,
)
from boxclock.layers.staging import judge_deliveries, judge_events
from boxclock.operators import lookups
from boxclock.operators.lookups import (
    LARGE_INPUT_BYTES_CONF,
    SMALL_INPUT_BYTES_CONF,
    Salting,
    lookup,
    prefilter_by_keys,
    shared_keys,
    with_keys_in,
    without_keys_in,
)
from boxclock.plans.definitions import REPAIRED_FACTS
from boxclock.plans.facts import load_charges, load_facts, merge_facts
from boxclock.plans.ledger import post_changes
from boxclock.plans.queries import late_master_data_repair
from boxclock.plans.runs import load_event_fact, prepare_event_fact
from boxclock.quality.checks import evaluate_checks
from boxclock.sources.folders import _ScratchFolder, materialize
from boxclock.sources.raw import RawFolder
from boxclock.sources.warehouse import MAX_REMOVED_ROWS, Transaction
from boxclock.streaming.replay import replay
from tests.support import (
    make_event,
    collect_rows,
    settings,
    small_fleet,
    make_snapshot,
    write_tables,
)

LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_BYTES_CONF: 0,
    LARGE_INPUT_BYTES_CONF: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxConcurrentOutputFileWriters": 0,
}
NUM_EVENTS = 4000
FIRST_NIGHT = datetime(2026, 4, 1)
SECOND_NIGHT = datetime(2026, 6, 10)


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    """Write raw tables for 100 containers with 10 trips each. One ownership change arrives only in the later snapshot."""
    events = [
        make_event(
            raw_id,
            f"E{raw_id if raw_id % 200 else raw_id // 2 + 1:05d}",
            schema.EVENT_TYPES[raw_id % 4],
            f"2026-03-{1 + raw_id // 400 * 2 + raw_id % 4:02d} 10:00:00",
            container_no=f"BOX{raw_id // 4 % 100}",
            booking_ref=f"B{raw_id // 4}",
            loaded_at=FIRST_NIGHT if raw_id < 0.9 * NUM_EVENTS else SECOND_NIGHT,
        )
        for raw_id in range(NUM_EVENTS)
    ]
    tables = small_fleet() | {
        "container": make_snapshot(
            *((f"BOX{i}", "20DC", "OWN", "2025-01-01") for i in range(100))
        ),
        "container_change": make_snapshot(
            ("BOX2", "20DC", "LEASED", "2025-06-01"), at=FIRST_NIGHT
        )
        + make_snapshot(("BOX7", "20DC", "LEASED", "2026-03-10")),
        "shipment": make_snapshot(
            *(
                (f"B{trip}", "C1", "BOX1", "V1", "XAONE", "XAONE")
                for trip in range(NUM_EVENTS // 4)
            )
        ),
    }
    return write_tables(tmp_path_factory.mktemp("fleet"), events=events, **tables)


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table."""
    dfs_by_table = {}
    original_write = Transaction._write

    def spy_write(transaction, table, rows, measures):
        dfs_by_table[table] = rows
        return original_write(transaction, table, rows, measures)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    return dfs_by_table


@pytest.fixture
def held_trips(monkeypatch):
    """Capture the trip DataFrames materialized to scratch storage."""
    trip_dfs, original_hold = [], _ScratchFolder.hold

    def spy_hold(folder, rows, dense):
        if "disc_ts" in rows.columns:
            trip_dfs.append(rows)
        return original_hold(folder, rows, dense)

    monkeypatch.setattr(_ScratchFolder, "hold", spy_hold)
    return trip_dfs


def count_shuffled_rows(df, column):
    """Execute `df` and sum the shuffle records written by all exchanges whose schema includes `column`."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    total, nodes = 0, [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return total


def test_bulk_delete_does_not_shuffle_remaining_rows(spark, warehouse, written):
    table = schema.Table(
        "test.numbers", {"name": "string", "number": "bigint"}, ("name",)
    )
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "string(id) AS name", "id AS number"
    )
    with settings(spark, LARGE_INPUT_SETTINGS | {MAX_REMOVED_ROWS: 0}):
        with warehouse.transaction() as transaction:
            transaction.append(table, df)
            transaction.remove(table, df.filter("number % 7 = 0 AND number < 15000"))
        assert count_shuffled_rows(written[table], "number") == 0
    assert collect_rows(warehouse.read(table), "number") == [
        (n,) for n in range(20_000) if n % 7 or n >= 15_000
    ]


def test_staging_shuffles_only_rows_with_duplicate_ids(spark, fleet):
    events_df = RawFolder(spark, fleet).events()
    expected = collect_rows(
        judge_events(events_df), "raw_id", "event_ts", "reject_reason"
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        validated_df = judge_events(events_df)
        assert 0 < count_shuffled_rows(validated_df, "event_ts") < 0.05 * NUM_EVENTS
        assert (
            collect_rows(validated_df, "raw_id", "event_ts", "reject_reason")
            == expected
        )


def test_customer_and_version_joins_share_one_shuffle(spark, fleet, warehouse):
    layers = Layers(RawFolder(spark, fleet), warehouse, ["customer"])
    prepare_event_fact(warehouse, layers)
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            count_shuffled_rows(layers.resolve(layers.staged_events), "event_ts")
            < 1.5 * NUM_EVENTS
        )


@pytest.mark.parametrize("booking", ["booking_ref", "'B1'", "NULL"])
def test_shared_shuffle_distributes_hot_container_across_partitions(
    spark, fleet, booking
):
    layers = Layers(RawFolder(spark, fleet))
    hot_keys = {"container_no": "'BOX7'", "booking_ref": booking}
    skewed_columns = {
        name: expr(f"IF(raw_id % 3 = 0, {value}, {name})")
        for name, value in hot_keys.items()
    }
    events_df = materialize(layers.staged_events.withColumns(skewed_columns))
    lookup_dfs = layers.reference("shipment"), layers.dimension("customer")
    expected_df = with_container_version(
        with_customer(events_df, *lookup_dfs), layers.versions
    )
    with settings(
        spark,
        LARGE_INPUT_SETTINGS
        | {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32},
    ):
        joined_df = with_customer_and_version(
            events_df, *lookup_dfs, layers.versions, Salting(events_df, "event_id")
        )
        rows_with_partition = collect_rows(
            joined_df, *expected_df.columns, spark_partition_id()
        )
    assert max(Counter(row[-1] for row in rows_with_partition).values()) < 0.15 * len(
        rows_with_partition
    )
    assert [row[:-1] for row in rows_with_partition] == collect_rows(expected_df)


def test_stored_events_take_less_space_than_plain_parquet(
    spark, fleet, warehouse, tmp_path
):
    events_df = RawFolder(spark, fleet).events()
    events_df.write.parquet(str(tmp_path / "plain"))
    with warehouse.transaction() as transaction:
        stored = transaction.append(schema.RAW_EVENTS, events_df)
    baseline_bytes = sum(
        file.stat().st_size for file in (tmp_path / "plain").glob("*.parquet")
    )
    assert sum(stored.files().values()) < 0.7 * baseline_bytes
    assert collect_rows(stored.read()) == collect_rows(events_df)


def test_ledger_shuffles_unaggregated_amounts_once(spark, warehouse, written):
    key_exprs = (
        "'BOX1' AS container_no",
        "string(id) AS booking_ref",
        "'DEMURRAGE' AS charge_type",
        "'C1' AS customer_id",
    )
    old_df, new_df = (
        spark.range(100).selectExpr(*key_exprs, f"{usd} AS charge_usd")
        for usd in ("5.0", "IF(id = 3, 7.0, 5.0)")
    )
    with warehouse.transaction() as transaction:
        post_changes(transaction, old_df, new_df, run_id=1)
    ledger_df = written[schema.CHARGE_LEDGER]
    assert (
        count_shuffled_rows(ledger_df, "old_usd")
        == count_shuffled_rows(ledger_df, "booking_ref")
        == 200
    )
    assert collect_rows(
        warehouse.read(schema.CHARGE_LEDGER), "booking_ref", "change_usd"
    ) == [("3", 2)]


def test_delivery_validation_shuffles_only_rows_with_duplicate_ids(
    spark, fleet, warehouse
):
    events_df = RawFolder(spark, fleet).events()
    history = {
        "staged": warehouse.read(schema.STAGED_EVENTS),
        "rejected": warehouse.read(schema.REJECTED_EVENTS),
    }
    expected = collect_rows(
        judge_deliveries(events_df, **history), "raw_id", "reject_reason"
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        validated_df = judge_deliveries(events_df, **history)
        assert 0 < count_shuffled_rows(validated_df, "voyage_no") < 0.05 * NUM_EVENTS
        assert collect_rows(validated_df, "raw_id", "reject_reason") == expected


def test_pool_container_bookings_are_not_replicated_for_every_salt(spark):
    base_df = spark.range(30_000).selectExpr("'POOL' AS container_no", "id")
    skewed_df = materialize(
        base_df.selectExpr("*", "string(IF(id % 3 = 0, 0, id)) AS booking_ref")
    )
    lookup_df = materialize(
        base_df.selectExpr("container_no", "string(id) AS booking_ref", "id AS trip")
    )
    with settings(spark, LARGE_INPUT_SETTINGS | {"spark.sql.adaptive.enabled": False}):
        joined_df = lookup(
            skewed_df, lookup_df, schema.TRIPS.key, salting=Salting(skewed_df, "id")
        )
        assert count_shuffled_rows(joined_df, "trip") < 1.2 * 30_000
        rows_with_partition = collect_rows(
            joined_df, "id", "trip", spark_partition_id()
        )
    assert [row[:2] for row in rows_with_partition] == [
        (row_id, row_id if row_id % 3 else 0) for row_id in range(30_000)
    ]
    assert max(Counter(row[-1] for row in rows_with_partition).values()) < 0.25 * len(
        rows_with_partition
    )


def test_fact_merge_does_not_shuffle_new_events_by_id(spark, fleet, warehouse, written):
    layers = Layers(RawFolder(spark, fleet), warehouse)
    prepare_event_fact(warehouse, layers)
    load_facts(warehouse, layers, arrived_before=SECOND_NIGHT)
    with settings(spark, LARGE_INPUT_SETTINGS):
        load_facts(warehouse, layers)
        plan = (
            written[schema.EVENT_FACT]._jdf.queryExecution().executedPlan().toString()
        )
        redelivered_df = layers.staged_events.withColumn(
            "event_type", expr("IF(raw_id = 5, 'GTIN', event_type)")
        )
        with warehouse.transaction() as transaction:
            assert merge_facts(transaction, layers, redelivered_df, run_id=99).rows == 1
    assert "hashpartitioning(event_id" not in plan
    assert collect_rows(layers.facts, "event_id", "event_type") == collect_rows(
        redelivered_df, "event_id", "event_type"
    )


def test_replay_splits_feed_into_ordered_batches_without_shuffle(
    spark, fleet, tmp_path, monkeypatch
):
    events_df = RawFolder(spark, fleet).events()
    snapshots = []

    def capture_snapshot():
        snapshots.append(collect_rows(spark.read.parquet(str(tmp_path))))

    monkeypatch.setattr(
        type(events_df),
        "repartitionByRange",
        lambda *_: pytest.fail("the feed was shuffled"),
    )
    feed = SimpleNamespace(
        folder=str(tmp_path), max_bytes_per_batch=None, catch_up=capture_snapshot
    )
    replay(feed, events_df, order=["loaded_at", "raw_id"], batches=4)
    expected = collect_rows(events_df)
    assert [round(4 * len(rows) / NUM_EVENTS) for rows in snapshots] == [1, 2, 3, 4]
    assert (
        all(rows == expected[: len(rows)] for rows in snapshots)
        and snapshots[-1] == expected
    )


@pytest.mark.parametrize(
    "select, expected", [(with_keys_in, [None, "7"]), (without_keys_in, ["absent"])]
)
def test_semi_and_anti_joins_with_small_table_do_not_shuffle_large_batch(
    spark, select, expected
):
    batch_keys_df = materialize(
        spark.range(50_000).selectExpr("string(nullif(id, 0)) AS booking_ref")
    )
    small_df = materialize(
        spark.sql("SELECT explode(array('7', 'absent', NULL)) AS booking_ref")
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        filtered_df = select(small_df, batch_keys_df, ["booking_ref"])
        assert count_shuffled_rows(filtered_df, "booking_ref") < 100
        assert collect_rows(filtered_df) == [(booking,) for booking in expected]


def test_materialized_events_are_resolved_in_one_shuffle(spark, fleet):
    raw = RawFolder(spark, fleet)
    baseline_df = Layers(raw, lookups=["customer"]).facts
    expected = collect_rows(baseline_df)
    with settings(spark, LARGE_INPUT_SETTINGS):
        facts_df = Layers(raw, lookups=["customer"]).judged_once().facts
        assert count_shuffled_rows(facts_df, "event_ts") < 1.5 * NUM_EVENTS
        assert collect_rows(facts_df, *baseline_df.columns) == expected


def test_prefilter_computes_key_ranges_without_shuffling_batch_keys(spark, monkeypatch):
    history_df = materialize(
        spark.range(50_000).selectExpr(
            "concat('E', 100000 + nullif(id, 49000)) AS event_id", "id"
        )
    )
    batch_df = history_df.filter("id >= 30000")
    collected_dfs = []
    original_collect = type(history_df).collect
    with settings(spark, LARGE_INPUT_SETTINGS), monkeypatch.context() as patch:
        patch.setattr(
            type(history_df),
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        candidates_df = prefilter_by_keys(history_df, batch_df, ["event_id"])
        assert (
            sum(
                count_shuffled_rows(df, column)
                for df in collected_dfs
                for column in ("event_id", "prefix")
            )
            < 1000
        )
    assert set(collect_rows(candidates_df)) == set(collect_rows(batch_df))


@pytest.mark.parametrize("event_id", ["concat('E', 100000 + id)", "md5(string(id))"])
def test_shared_keys_finds_existing_ids_without_joining_all_rows(
    spark, event_id, monkeypatch
):
    events_df = materialize(
        spark.range(50_000).selectExpr(f"{event_id} AS event_id", "id")
    )
    history_df = events_df.filter("id < 10000")
    batch_df = events_df.filter("id >= 10000 OR id % 1000 = 7")
    expected = collect_rows(history_df.filter("id % 1000 = 7"), "event_id")
    with settings(spark, LARGE_INPUT_SETTINGS):
        shared_df = shared_keys(history_df, batch_df, ["event_id"])
        assert (
            count_shuffled_rows(shared_df, "event_id")
            + count_shuffled_rows(shared_df, "entry_event_id")
            < 100
        )
        assert collect_rows(shared_df) == expected
        assert (
            collect_rows(
                shared_keys(history_df, batch_df.filter("id < 0"), ["event_id"])
            )
            == []
        )
        monkeypatch.setattr(lookups, "_MAX_FILTER_KEYS", 0)
        assert collect_rows(shared_keys(history_df, batch_df, ["event_id"])) == expected


def test_pricing_reshuffles_only_hot_container_cycles(
    spark, awkward, warehouse, monkeypatch
):
    baseline, large = (Layers(RawFolder(spark, awkward), warehouse) for _ in range(2))
    load_event_fact(warehouse, baseline)
    load_charges(warehouse, baseline)
    expected = collect_rows(warehouse.read(schema.CHARGE_FACT))
    (hot_key,), hot_cycle_count = Counter(
        collect_rows(baseline.numbered_cycles, "container_no")
    ).most_common(1)[0]
    monkeypatch.setattr(Salting, "hot_values", lambda *_: [hot_key, None])
    with settings(spark, LARGE_INPUT_SETTINGS):
        load_charges(warehouse, large)
        assert (
            count_shuffled_rows(large.numbered_cycles, "gtin_ts")
            == hot_cycle_count
            < baseline.numbered_cycles.count()
        )
    assert collect_rows(warehouse.read(schema.CHARGE_FACT)) == expected
    assert large.trip_totals == baseline.trip_totals and collect_rows(
        large.quarantine
    ) == collect_rows(baseline.quarantine)


def test_quality_checks_prune_first_and_last_event_columns_from_trips(
    spark, awkward, warehouse, held_trips
):
    baseline, large = (Layers(RawFolder(spark, awkward), warehouse) for _ in range(2))
    load_event_fact(warehouse, baseline)
    with settings(spark, LARGE_INPUT_SETTINGS):
        results = collect_rows(evaluate_checks(large, SECOND_NIGHT))
    (materialized_df,) = held_trips
    assert not {"first_event_ts", "last_event_ts"} & set(materialized_df.columns)
    assert results == collect_rows(evaluate_checks(baseline, SECOND_NIGHT))
    assert collect_rows(large.cycles) == collect_rows(baseline.cycles) and collect_rows(
        large.trips
    ) == collect_rows(baseline.trips)
