"""Tests for reports and audits against hand-computed rows, covering ties, nulls and boundaries."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from perigee.plans import audits, reports
from tests.builders import (
    DAY,
    NEXT_DAY,
    NOON,
    make_approach,
    make_delivery,
    make_entry,
    flagged,
    make_feed_response,
    make_risk_response,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        return Counter(
            map(tuple, plan(spark, write_dataset(tmp_path, **tables)).collect())
        )

    return run_plan


def minutes_after_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def stored(object_id, day=DAY, **columns) -> dict:
    return {"id": object_id, "feed_date": day} | columns


def make_deliveries(*entries: dict) -> list[dict]:
    return [make_delivery(entry_id, entry) for entry_id, entry in enumerate(entries)]


def test_peak_hour_is_end_exclusive_spans_midnight_and_prefers_earliest(run):
    approaches = [(1, 0), (1, 0), (2, 60), (3, 700), (4, 740), (5, 900), (None, 1)]
    rows = [
        stored(i, close_approach_date=minutes_after_noon(minutes))
        for i, minutes in approaches
    ] + [stored(6)]
    assert run(reports.peak_hour_per_day, space_objects=rows) == Counter(
        [
            (DAY, minutes_after_noon(700), 2, 3),
            (NEXT_DAY, minutes_after_noon(740), 1, 2),
        ]
    )


def test_monthly_rollup_uses_latest_revision_and_separates_null_body_from_totals(run):
    unmeasured_approach = make_approach(
        minutes_after_noon(1),
        orbiting_body=None,
        relative_velocity=None,
        miss_distance=None,
    )
    entries = [
        make_delivery(1, make_entry(1, make_approach(km=1.0, speed=99.0))),
        make_delivery(
            2,
            make_entry(
                1,
                make_approach(km=50.0, speed=10.0),
                unmeasured_approach,
                is_sentry_object=True,
            ),
        ),
        make_delivery(
            3, make_entry(2, make_approach(km=70.0, speed=20.0), size_km=3.0)
        ),
    ]
    month = date(2025, 1, 1)
    earth_stats = (2, 2, 0, 1, 50, 15, 3)
    null_body_stats = (1, 1, 0, 1, None, None, 0.2)
    total_counts = (3, 2, 0, 2)
    assert run(reports.monthly_rollup, feed_entries=entries) == Counter(
        [
            ("month_body", month, "Earth", *earth_stats),
            ("month_body", month, None, *null_body_stats),
            ("body", None, "Earth", *earth_stats),
            ("body", None, None, *null_body_stats),
            ("month", month, None, *total_counts, 50, 15, 3),
            ("all", None, None, *total_counts, 50, 15, 3),
        ]
    )


def test_object_history_starts_new_version_when_value_reverts(run):
    observations = [
        (1, "22.0", 0),
        (1, "22.0", 0),
        (2, "22", 1),
        (3, None, 2),
        (4, "22", 2),
    ]
    entries = [
        make_delivery(
            entry_id,
            make_entry(1, absolute_magnitude_h=magnitude),
            minutes_after_noon(minutes),
        )
        for entry_id, magnitude, minutes in observations
    ]
    assert run(reports.object_history, feed_entries=entries) == Counter(
        [
            (1, 1, "Rock 1", 22, False, False, NOON, minutes_after_noon(2), 2),
            (
                1,
                2,
                "Rock 1",
                None,
                False,
                False,
                minutes_after_noon(2),
                minutes_after_noon(2),
                1,
            ),
            (1, 3, "Rock 1", 22, False, False, minutes_after_noon(2), None, 1),
        ]
    )


def test_revision_diff_compares_numbers_by_value_and_skips_failed_fetches(run):
    equivalent_entry = make_entry(1, absolute_magnitude_h="2.2e1")
    changed_entry = make_entry(2, make_approach(km=5.0))
    feed = [
        make_feed_response(1, make_entry(1), make_entry(2), make_entry(3)),
        make_feed_response(2, status=500),
        make_feed_response(
            3,
            equivalent_entry,
            make_entry(2),
            changed_entry,
            make_entry(4, make_approach(miss_distance=None)),
        ),
    ]
    assert run(audits.feed_revision_diff, feed_raw=feed) == Counter(
        [
            (3, 2, NOON, 1, "changed", 384400, 5),
            (3, 3, NOON, 1, "removed", 384400, None),
            (3, 4, NOON, 1, "added", None, None),
        ]
    )


def test_load_calendar_begins_at_history_start_and_has_no_gaps(run):
    dates = {day: date(2023, 1, day) for day in range(1, 8)}
    feed = [
        make_feed_response(1, day=dates[3], status=500),
        make_feed_response(2, make_entry("x"), day=dates[5]),
        make_feed_response(3, make_entry(1), day=dates[6]),
        make_feed_response(4, day=dates[6]),
        make_feed_response(5, day=dates[7], status=None),
    ]
    rows = [stored(1, date(2022, 12, 31)), stored(None, dates[3]), stored(1, dates[4])]
    assert run(audits.load_calendar, feed_raw=feed, space_objects=rows) == Counter(
        [
            (dates[1], dates[2], 2, "unfetched"),
            (dates[3], dates[4], 2, "stored"),
            (dates[5], dates[5], 1, "landed"),
            (dates[6], dates[6], 1, "empty"),
            (dates[7], dates[7], 1, "failed"),
        ]
    )


def test_largest_objects_counts_every_join_combination(run):
    complete_size = stored(
        1, estimated_diameter_min_km=1.005, estimated_diameter_max_km=12.0
    )
    sizes = [
        complete_size,
        stored(1, estimated_diameter_min_km=1.0),
        stored(None),
        stored(2),
    ]
    rows = [stored(1, name="a"), stored(1, name="a"), stored(None, name="b")]
    assert run(
        reports.largest_objects, space_objects=rows, estimated_size=sizes
    ) == Counter(
        ("a", label, size, 4)
        for label in ("1.01 km - 12 km", None)
        for size in (12, None)
    )


def test_busiest_days_from_feed_skips_emptied_pages_and_breaks_ties_by_highest_fetch_id(
    run,
):
    feed = [
        make_feed_response(1, make_entry(1)),
        make_feed_response(2),
        make_feed_response(3, make_entry(2), page_id=1, fetched_at=NOON),
        make_feed_response(
            4,
            make_entry(3, make_approach(minutes_after_noon(720))),
            make_entry("x"),
            page_id=1,
            fetched_at=NOON,
        ),
        make_feed_response(5, page_id=1, status=503),
    ]
    assert run(reports.busiest_days_from_feed, feed_raw=feed) == Counter(
        [(NEXT_DAY, 1)]
    )


def test_field_drift_traverses_nested_fields_and_skips_empty_values(run):
    nested = True
    for _ in range(7):
        nested = {"in": [nested, nested]}
    entry = {
        "id": 1,
        "deep": nested,
        "text": '{"a": 1}',
        "null": None,
        "list": [],
        "record": {},
    }
    feed = [
        make_feed_response(1, {"old": 1}),
        make_feed_response(2, entry, {"id": 2}, None),
    ]
    assert run(audits.feed_field_drift, feed_raw=feed) == Counter(
        [
            (DAY, "id", 2, 3, True),
            (DAY, "text", 1, 3, False),
            (DAY, "deep" + ".in" * 7, 1, 3, False),
        ]
    )


def test_closest_per_day_uses_latest_revision_and_breaks_ties_by_time_then_id(run):
    entries = make_deliveries(
        make_entry(1, make_approach(km=1.0)),
        make_entry(1, make_approach(miss_distance=None)),
        make_entry(2, make_approach(minutes_after_noon(1))),
        *[make_entry(object_id) for object_id in (5, 4, 3)],
    )
    assert run(reports.closest_per_day, feed_entries=entries) == Counter(
        (DAY, rank, i, f"Rock {i}", NOON, 384400, 1)
        for rank, i in [(1, 3), (2, 4), (3, 5)]
    )


def test_closest_records_ignores_ties_and_compares_bodies_case_sensitively(run):
    earth_approaches = [
        make_approach(minutes_after_noon(minutes), km)
        for minutes, km in [(0, 9.0), (1, 9.0), (2, 4.0)]
    ]
    other_approaches = [
        make_approach(minutes_after_noon(3), 20.0, orbiting_body="EARTH")
    ]
    other_approaches += [make_approach(minutes_after_noon(4), 1.0, orbiting_body=None)]
    entries = make_deliveries(
        make_entry(1, *earth_approaches, *other_approaches),
        make_entry(2, make_approach(km=9.0)),
    )
    assert run(reports.closest_records, feed_entries=entries) == Counter(
        [
            ("Earth", NOON, 1, "Rock 1", 9, None, minutes_after_noon(2)),
            ("Earth", minutes_after_noon(2), 1, "Rock 1", 4, 9, None),
            ("EARTH", minutes_after_noon(3), 1, "Rock 1", 20, None, None),
        ]
    )


def test_daily_trend_fills_missing_days_and_averages_only_within_date_range(run):
    rows = [stored(i, close_approach_date=NOON) for i in (1, 1, None)] + [stored(3)]
    third_day_columns = {
        "close_approach_date": minutes_after_noon(2 * 1440),
        "is_potentially_hazardous_asteroid": True,
    }
    rows += [stored(i, **third_day_columns) for i in (1, 2, 2)]
    assert run(reports.daily_trend, space_objects=rows) == Counter(
        [
            (DAY, 3, 0, 1, 1, 3),
            (NEXT_DAY, 0, 0, 0, 1, 1.5),
            (date(2025, 1, 19), 3, 3, 1, 2, 2),
        ]
    )


def test_return_intervals_deduplicates_across_tables_and_interpolates_median(run):
    approaches = [(1, 0), (1, 720), (2, 0), (2, 0), (None, 0), (None, 5)]
    rows = [
        stored(i, close_approach_date=minutes_after_noon(minutes))
        for i, minutes in approaches
    ]
    entries = make_deliveries(
        make_entry(
            1,
            make_approach(minutes_after_noon(720), orbiting_body="Mars"),
            make_approach(minutes_after_noon(2880)),
        )
    )
    assert run(
        reports.return_intervals, space_objects=rows, feed_entries=entries
    ) == Counter([(1, 3, NOON, minutes_after_noon(2880), 0.5, 1, 1.5)])


def test_size_distance_matrix_uses_inclusive_lower_bounds_and_no_unit_fallback(run):
    boundary_size = {
        "estimated_diameter": {"meters": {"estimated_diameter_max": "140"}}
    }
    entries = make_deliveries(
        make_entry(
            1, make_approach(), make_approach(minutes_after_noon(1)), **boundary_size
        ),
        make_entry(2, is_potentially_hazardous_asteroid=True, **boundary_size),
        make_entry(
            3, make_approach(miss_distance={"kilometers": "5"}), estimated_diameter=None
        ),
    )
    assert run(reports.size_distance_matrix, feed_entries=entries) == Counter(
        [(2, 1, 3, 2, 1, 0.75), (-1, -1, 1, 1, 0, 0.25)]
    )


def test_approach_rankings_ranks_ties_equally_and_leaves_nulls_unranked(run):
    entries = make_deliveries(
        make_entry(1, make_approach(km=5.0, speed=1.0)),
        make_entry(2, make_approach(km=5.0, speed=2.0), estimated_diameter=None),
        make_entry(3, make_approach(km=6.0, relative_velocity=None), size_km=3.0),
    )
    assert run(reports.approach_rankings, feed_entries=entries) == Counter(
        [
            (1, NOON, "Rock 1", 5, 3600, 0.2, 1, 2, 2),
            (2, NOON, "Rock 2", 5, 7200, None, 1, 1, None),
            (3, NOON, "Rock 3", 6, None, 3, 3, None, 1),
        ]
    )


def test_risk_refresh_list_treats_assessment_fetched_at_entry_time_as_fresh(run):
    entries = 2 * make_deliveries(
        *map(flagged, (1, " 01", 2, 3, 4, "x")), make_entry(5)
    )
    risk_responses = [
        make_risk_response(1, 2, status=500),
        make_risk_response(2, 3, fetched_at=minutes_after_noon(-1)),
        make_risk_response(3, 3, {"energy": "much"}),
        make_risk_response(4, 4, fetched_at=NOON),
    ]
    assert run(
        reports.risk_refresh_list, feed_entries=entries, risk_raw=risk_responses
    ) == Counter(
        [
            (1, 2, NOON, None, "never_asked"),
            (2, 1, NOON, None, "no_valid_answer"),
            (3, 1, NOON, minutes_after_noon(-1), "stale"),
        ]
    )


def test_risk_as_of_entry_joins_one_whole_assessment_without_lookahead(run):
    risk_responses = [
        make_risk_response(1, 1, {"ip": 0.5, "energy": 3}, fetched_at=NOON),
        make_risk_response(2, 1, {"ip": 0.25}, fetched_at=NOON),
        make_risk_response(3, 1, {"ip": 1}),
        make_risk_response(4, 2, {"ip": 1}),
    ]
    entries = 2 * make_deliveries(flagged(1), flagged(2), make_entry(1))
    assert run(
        reports.risk_as_of_entry, feed_entries=entries, risk_raw=risk_responses
    ) == Counter([(0, 1, NOON, 2, NOON, 0.25, None, None), (1, 2, NOON, *[None] * 5)])


def test_risk_changes_compares_typed_values_and_avoids_division_by_zero(run):
    summaries = [
        {"ip": 0},
        {"ip": "0e3", "note": 1},
        {"ip": 0.25},
        {"ip": "x"},
        {"ip": 0.5},
        {},
    ]
    risk_responses = [
        make_risk_response(fetch_id, 1, summary)
        for fetch_id, summary in enumerate(summaries)
    ]
    changes = run(reports.risk_changes, risk_raw=risk_responses).elements()
    assert sorted((row[0], row[2], *row[-2:]) for row in changes) == [
        (0, 1, None, None),
        (2, 2, 0, None),
        (4, 3, 0.25, 2),
        (5, 4, 0.5, None),
    ]


def test_risk_watchlist_includes_all_approaches_of_currently_flagged_objects(run):
    entries = make_deliveries(
        flagged(1, make_approach(km=7.0)),
        make_entry(1, make_approach(minutes_after_noon(1), 7.0), name="(New)"),
        flagged(2),
        make_entry(2),
        flagged(3),
    )
    risk_responses = [
        make_risk_response(i, i, {"ip": 0.5, "energy": 8}) for i in (1, 2)
    ]
    assert run(
        reports.risk_watchlist, feed_entries=entries, risk_raw=risk_responses
    ) == Counter([(1, "New", 0.5, 8, None, 4, 2, 7, NOON)])


def test_join_fanout_leaves_null_ids_unmatched_and_breaks_ties_by_smallest_id(run):
    objects, sizes = (
        list(map(stored, ids)) for ids in ([1, 2, 2, 3, None], [1, 1, 2, None])
    )
    unmatched_tables = ["relative_velocity", "miss_distance", "sentry_object"]
    assert run(
        audits.join_fanout, space_objects=objects, estimated_size=sizes
    ) == Counter(
        [("estimated_size", 2, 4, 2, 1, 1, 2)]
        + [(name, 0, 0, 5, 0, None, None) for name in unmatched_tables]
    )


def test_unit_consistency_allows_one_percent_tolerance_and_skips_nulls(run):
    speeds = [
        (1, 1.0, 3635.0),
        (None, 1.0, 3637.0),
        (None, 1.0, 3637.0),
        (3, None, 5.0),
    ]
    rows = [
        stored(
            i,
            relative_velocity_km_per_sec=km_per_sec,
            relative_velocity_km_per_hour=km_per_hour,
        )
        for i, km_per_sec, km_per_hour in speeds
    ]
    assert run(audits.unit_consistency, relative_velocity=rows) == Counter(
        2
        * [
            (
                "relative_velocity",
                None,
                DAY,
                "relative_velocity_km_per_hour",
                3637,
                3600,
            )
        ]
    )


def test_load_reconciliation_allows_duplicate_loads_but_flags_orphans_and_missing_assessments(
    run,
):
    detail_rows = [stored(1), stored(1), stored(2)]
    tables = dict.fromkeys(
        ["estimated_size", "relative_velocity", "miss_distance"], detail_rows
    )
    tables["space_objects"] = [stored(1), stored(1), stored(2, is_sentry_object=True)]
    assert run(
        audits.load_reconciliation, sentry_object=2 * [stored(None)], **tables
    ) == Counter([(DAY, 2, 1, 1, 1, 1, 0, 1), (DAY, None, 0, 0, 0, 0, 2, 0)])


def test_approach_time_mismatches_allows_epoch_within_same_minute(run):
    minute_start_ms = int(make_approach()["epoch_date_close_approach"])
    epochs = [
        str(minute_start_ms + 59_999),
        str(minute_start_ms + 60_000),
        None,
        "soon",
    ]
    approaches = [make_approach(epoch_date_close_approach=epoch) for epoch in epochs]
    approaches += [
        make_approach(close_approach_date="2025-1-17"),
        make_approach(minutes_after_noon(720)),
    ]
    entries = 2 * make_deliveries(make_entry(1, *approaches))
    assert run(audits.approach_time_mismatches, feed_entries=entries) == Counter(
        [
            (0, 1, 1, NOON, False, True, False),
            (0, 3, 1, NOON, False, True, False),
            (0, 4, 1, NOON, True, False, False),
            (0, 5, 1, minutes_after_noon(720), False, False, True),
        ]
    )
