from datetime import date

from boxclock.definitions import build_definition_sql
from boxclock.layers.catalog import Layers
from boxclock.plans.dimensions import (
    DIMENSIONS,
    load_dimensions,
    replay_container_changes,
    replay_member_snapshots,
)
from boxclock.plans.queries import type1_dimension_upsert
from boxclock.sources.raw import RawFolder
from tests.support import assert_matches_sql, collect_rows, make_snapshot, write_tables


def load_dimension(warehouse, folder, name, **tables):
    layers = Layers(
        RawFolder(warehouse.spark, write_tables(folder, **tables)), warehouse
    )
    return load_dimensions(warehouse, layers, [name])[name]


def test_scd1_upsert_preserves_surrogate_keys_and_never_deletes_members(
    warehouse, tmp_path
):
    def read_members():
        return {
            row.port_code: row for row in warehouse.read(DIMENSIONS["port"]).collect()
        }

    load_dimension(
        warehouse,
        tmp_path / "a",
        "port",
        port=make_snapshot(("XAONE", "One", "XA"), ("XBTWO", "Two", "XB")),
    )
    before = read_members()
    next_snapshot = make_snapshot(("XAONE", "ONE", "XA"), ("XCNEW", "New", "XC"))
    assert load_dimension(warehouse, tmp_path / "b", "port", port=next_snapshot)[
        :2
    ] == (1, 1)
    assert (
        load_dimension(
            warehouse, tmp_path / "c", "port", port=next_snapshot
        ).rows_written
        == 0
    )
    after = read_members()
    assert (
        after["XAONE"].port_sk,
        after["XAONE"].port_name,
        after["XAONE"].updates,
    ) == (before["XAONE"].port_sk, "ONE", 1)
    assert after["XBTWO"] == before["XBTWO"]
    assert after["UNKNOWN"].port_sk == -1
    assert len({row.port_sk for row in after.values()}) == 4


def test_scd2_ignores_unchanged_and_backdated_records(warehouse, tmp_path):
    def apply_changes(folder, *changes):
        return load_dimension(
            warehouse,
            tmp_path / folder,
            "container",
            container=make_snapshot(("BOX1", "20DC", "OWN", "2025-01-01")),
            container_change=make_snapshot(
                *(
                    ("BOX1", "20DC", owner, effective_date)
                    for owner, effective_date in changes
                )
            ),
        )

    def read_versions():
        versions_df = warehouse.read(DIMENSIONS["container"]).filter(
            "container_no = 'BOX1'"
        )
        return collect_rows(
            versions_df, "valid_from", "valid_to", "owner_type", "container_sk"
        )

    apply_changes("a", ("OWN", "2025-06-01"), ("LEASED", "2026-02-01"))
    first, second = read_versions()
    backdated_and_new = (("LEASED", "2025-09-01"), ("OWN", "2026-04-01"))
    assert apply_changes("b", *backdated_and_new).versions_opened == 1
    assert apply_changes("c", *backdated_and_new).rows_written == 0
    history = read_versions()
    assert history[:2] == [
        first,
        (date(2026, 2, 1), date(2026, 4, 1), "LEASED", second[3]),
    ]
    assert history[2][:3] == (date(2026, 4, 1), None, "OWN")
    assert len({version[3] for version in history}) == len(history) == 3


def test_snapshot_replay_is_idempotent(spark, warehouse, awkward):
    def replay():
        replay_member_snapshots(warehouse, RawFolder(spark, awkward), "tariff_tier")
        replay_container_changes(warehouse, RawFolder(spark, awkward))
        return [
            warehouse.parts(DIMENSIONS[name]) for name in ("tariff_tier", "container")
        ]

    assert replay() == replay()


def test_scd1_upsert_merges_all_snapshots_in_order(spark, awkward):
    members_df = type1_dimension_upsert(spark, awkward)
    assert_matches_sql(
        members_df.drop("surrogate_key"),
        awkward,
        build_definition_sql("overwritten_members"),
    )
    keys = collect_rows(members_df, "dimension", "surrogate_key", "business_key")
    assert len({row[:2] for row in keys}) == len(keys)
    assert all(
        (surrogate_key == -1) == (business_key == "UNKNOWN")
        for _, surrogate_key, business_key in keys
    )
