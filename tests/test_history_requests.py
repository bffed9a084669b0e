"""Test that results rolled up from monthly aggregates match a day-by-day count. All rows are synthetic."""

from itertools import groupby, product

from isopleth.plans.history.requests import summarize_ranges
from tests.support import day, table, collect_column

# Hot streaks at both ends of the archive, one that is too short, and two that span a month boundary. Day 57 is missing.
HOT_DAY_OFFSETS = {
    *range(5),
    *range(10, 14),
    *range(28, 37),
    *range(40, 46),
    *range(54, 64),
    *range(86, 91),
}
OBSERVED_DAY_OFFSETS = [n for n in range(91) if n != 57]


def count_heatwaves(start, end):
    offsets_in_range = [
        n
        for n in OBSERVED_DAY_OFFSETS
        if (start is None or n >= start) and (end is None or n <= end)
    ]
    return sum(
        is_hot and len(list(run)) >= 5
        for is_hot, run in groupby(n in HOT_DAY_OFFSETS for n in offsets_in_range)
    )


def test_heatwave_counts_match_reference_for_all_date_ranges(spark):
    non_hot_temps = [35.0, None]
    daily_rows = [
        {
            "datetime": day(n),
            "tempmax": 36.0 if n in HOT_DAY_OFFSETS else non_hot_temps[n % 2],
        }
        for n in OBSERVED_DAY_OFFSETS
    ]
    dates = {None: None} | {n: day(n) for n in range(-1, 92)}
    ranges = list(product(dates, repeat=2))
    requests = [
        {"endpoint": "stats", "start_date": dates[start], "end_date": dates[end]}
        for start, end in ranges
    ]
    stats_df = summarize_ranges(
        table(spark, "history_requests", requests),
        table(spark, "obs_daily", daily_rows),
    )
    assert collect_column(stats_df, "heatwaves", "request_id") == [
        count_heatwaves(*bounds) for bounds in ranges
    ]
