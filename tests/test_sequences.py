"""Test sequence violation counts against a brute-force pairwise comparison."""

import random
from datetime import date, datetime

import pytest

from boxclock.operators.lookups import SMALL_INPUT_BYTES_CONF
from boxclock.operators.rows import constant_rows
from boxclock.quality import sequences
from tests.support import collect_rows, settings

COLUMNS = {
    "container_no": "string",
    "booking_ref": "string",
    "valid_from": "date",
    "event_id": "string",
    "event_type": "string",
    "event_ts": "timestamp_ntz",
}


def random_moves(num_bookings, most_scans):
    """Generate moves with frequent timestamp ties and out-of-order versions, as after a late-arriving change."""
    rng = random.Random(most_scans)
    return [
        {
            "container_no": f"BOX{booking % 3}",
            "booking_ref": f"B{booking // 2}" if booking % 20 else None,
            "valid_from": date(2026, rng.choice([1, 2, 2, 2, 3]), 1),
            "event_id": f"{booking} {event_type} {scan}",
            "event_type": event_type,
            "event_ts": datetime(2026, 3, rng.randint(1, 5)),
        }
        for booking in range(num_bookings)
        for event_type in ("DISC", "GTOT", "GTIN")
        for scan in range(rng.randint(0, most_scans))
    ]


def brute_force_counts(moves):
    def find_matches(move, event_type, *extra_keys):
        join_keys = ("container_no", "booking_ref", *extra_keys)
        candidates = (
            other
            for other in moves
            if all(other[key] == move[key] for key in join_keys)
        )
        return [
            other
            for other in candidates
            if other["event_type"] == event_type and move["booking_ref"]
        ]

    def count_out_of_order(event_type, next_event_type, *extra_keys):
        return sum(
            any(
                other["event_ts"] < move["event_ts"]
                for other in find_matches(move, next_event_type, *extra_keys)
            )
            for move in moves
            if move["event_type"] == event_type
        )

    return {
        "GTOT before DISC": count_out_of_order("DISC", "GTOT"),
        "GTOT before DISC, same version": count_out_of_order(
            "DISC", "GTOT", "valid_from"
        ),
        "GTIN before GTOT": count_out_of_order("GTOT", "GTIN"),
        "GTIN without GTOT": sum(
            move["event_type"] == "GTIN" and not find_matches(move, "GTOT")
            for move in moves
        ),
    }


def spark_counts(spark, moves):
    return dict(
        collect_rows(
            sequences.count_sequence_violations(
                constant_rows(spark, COLUMNS, [move.values() for move in moves])
            )
        )
    )


@pytest.mark.parametrize("bookings", [0, 300])
def test_single_scans_are_counted_without_a_second_pass(spark, monkeypatch, bookings):
    monkeypatch.setattr(
        sequences, "lookup", lambda *_, **__: pytest.fail("the moves were read again")
    )
    moves = random_moves(bookings, most_scans=1)
    assert spark_counts(spark, moves) == brute_force_counts(moves)


@pytest.mark.parametrize(
    "most_scans, changes", [(2, {}), (4, {SMALL_INPUT_BYTES_CONF: 0})]
)
def test_repeated_scans_across_versions_are_each_counted_once(
    spark, most_scans, changes
):
    moves = random_moves(150, most_scans)
    with settings(spark, changes):
        assert spark_counts(spark, moves) == brute_force_counts(moves)
