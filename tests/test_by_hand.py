"""Test analytics and quality reports on small synthetic feeds against hand-computed results."""

from datetime import date, timedelta

import pytest

from reeltally.analytics import jobs as analytics
from reeltally.analytics import popularity, series
from reeltally.analytics.published import read_gold
from reeltally.maintenance.product import merge_gold
from reeltally.model import GOLD
from reeltally.plans.layers import movie_catalog
from reeltally.quality import jobs as quality
from reeltally.sources.tables import read_tables
from reeltally.storage.warehouse import Batch
from tests.feeds import NAN, write_feeds
from tests.support import epoch, rating, rows, parse_utc

# January 1, 8, 15, 22 and 29 and February 5 are Mondays.
JAN_1, JAN_7, JAN_8, JAN_15, JAN_22, JAN_29 = (
    date(2024, 1, day) for day in (1, 7, 8, 15, 22, 29)
)
FEB_1, FEB_4, FEB_5 = (date(2024, 2, day) for day in (1, 4, 5))
ONE, TWO = "One (1999) ", "Two (2001-2003)"

MOVIES = [
    (1, ONE, "Drama| drama|War"),
    (1, None, "Action"),
    (2, TWO, "war"),
    (4, "Four (1999)", ""),
    (None, "No id (1999)", "Drama"),
]
RATINGS = [
    *(
        rating(user, 1, value, "2024-01-01")
        for user, value in ((1, 4.0), (2, 5.0), (3, 5.0))
    ),
    rating(1, 1, 2.0, "2024-01-07 23:59:59"),
    *(rating(user, 1, 3.0, "2024-01-08") for user in (1, 1, None)),
    rating(2, 1, 1.0, "2024-02-04"),
    rating(4, 2, 4.0, "2024-02-04"),
    rating(4, 2, 4.5, "2024-02-05"),
    rating(1, 3, 2.0, "2024-02-04"),
    rating(5, None, 3.0, "2024-02-05"),
    rating(5, 2, 0.5, None),
    *(rating(6, 1, value, "2024-03-01") for value in (5.5, NAN, None)),
]

EXPECTED = {
    analytics.most_active_movies: [
        (JAN_1, 1, 1, ONE, 7),
        (FEB_1, 1, 2, TWO, 2),
        (FEB_1, 2, 1, ONE, 1),
        (FEB_1, 3, 3, None, 1),
    ],
    analytics.trending_movies: [
        (JAN_1, 1, 1, ONE, 4, 0, 4),
        (JAN_29, 1, 1, ONE, 1, 0, 1),
        (JAN_29, 2, 2, TWO, 1, 0, 1),
        (JAN_29, 3, 3, None, 1, 0, 1),
    ],
    analytics.popularity_concentration: [
        (JAN_1, 1, 7, 1.0, 1, 0.0),
        (FEB_1, 3, 4, 0.5, 3, 0.166667),
    ],
    analytics.daily_avg_change: [
        (1, JAN_1, 4.6667, None, None, None),
        (1, JAN_7, 2.0, JAN_1, 6, -2.6667),
        (1, JAN_8, 3.0, JAN_7, 1, 1.0),
        (1, FEB_4, 1.0, JAN_8, 27, -2.0),
        (2, FEB_4, 4.0, None, None, None),
        (2, FEB_5, 4.5, FEB_4, 1, 0.5),
        (3, FEB_4, 2.0, None, None, None),
    ],
    analytics.rating_stability: [
        (1, ONE, 4, 8, 1.563486, 1.0, 5.0, False),
        (2, TWO, 2, 2, 0.353553, 4.0, 4.5, True),
    ],
    analytics.gold_consumer_report: [
        (JAN_1, 1, ONE, 3, 7, 1, -1.6667, 2.6667, 1.347168, False),
        (FEB_1, 2, TWO, 2, 2, 1, 0.5, 0.5, 0.353553, True),
        (FEB_1, 1, ONE, 1, 1, 2, -2.0, 2.0, None, None),
        (FEB_1, 3, None, 1, 1, 3, None, None, None, None),
    ],
    analytics.movie_period_rollup: [
        (1, "week", JAN_1, 2, 4, 4.0, 2.0, 5.0),
        (1, "week", JAN_8, 1, 3, 3.0, 3.0, 3.0),
        (1, "week", JAN_29, 1, 1, 1.0, 1.0, 1.0),
        (1, "month", JAN_1, 3, 7, 3.5714, 2.0, 5.0),
        (1, "month", FEB_1, 1, 1, 1.0, 1.0, 1.0),
        (1, "year", JAN_1, 4, 8, 3.25, 1.0, 5.0),
        (1, "all", None, 4, 8, 3.25, 1.0, 5.0),
        (2, "week", JAN_29, 1, 1, 4.0, 4.0, 4.0),
        (2, "week", FEB_5, 1, 1, 4.5, 4.5, 4.5),
        (3, "week", JAN_29, 1, 1, 2.0, 2.0, 2.0),
        *(
            (movie, *period, *metrics)
            for movie, *metrics in ((2, 2, 2, 4.25, 4.0, 4.5), (3, 1, 1, 2.0, 2.0, 2.0))
            for period in (("month", FEB_1), ("year", JAN_1), ("all", None))
        ),
    ],
    analytics.rolling_movie_metrics: [
        (1, JAN_1, *(3, 14 / 3) * 3),
        (1, JAN_7, *(4, 4.0) * 3),
        (1, JAN_8, 4, 2.75, 7, 25 / 7, 7, 25 / 7),
        (1, FEB_4, 1, 1.0, 4, 2.5, 8, 3.25),
        (2, FEB_4, *(1, 4.0) * 3),
        (2, FEB_5, *(2, 4.25) * 3),
        (3, FEB_4, *(1, 2.0) * 3),
    ],
    analytics.rating_trend: [
        (1, 8, JAN_1, FEB_4, -37.277929),
        (2, 2, FEB_4, FEB_5, 182.5),
    ],
    analytics.movie_series_filled: [
        (1, JAN_1, 4, 4.0, 0),
        (1, JAN_8, 3, 3.0, 0),
        (1, JAN_15, 0, 3.0, 1),
        (1, JAN_22, 0, 3.0, 2),
        (1, JAN_29, 1, 1.0, 0),
        (2, JAN_29, 1, 4.0, 0),
        (2, FEB_5, 1, 4.5, 0),
        (3, JAN_29, 1, 2.0, 0),
    ],
    analytics.movie_lifecycle: [
        (1, JAN_1, FEB_4, JAN_1, 3, JAN_7, 2, 26),
        (2, FEB_4, FEB_5, FEB_4, 1, FEB_4, 2, 0),
        (3, FEB_4, FEB_4, FEB_4, 1, FEB_4, 1, 0),
    ],
    analytics.movie_rating_distribution: [
        (1, 8, 2.0, 3.0, 4.0, 3.0, 0.25, 0.375),
        (2, 3, 0.5, 4.0, 4.5, 0.5, 1 / 3, 2 / 3),
        (3, 1, 2.0, 2.0, 2.0, 2.0, 1.0, 0.0),
    ],
    analytics.genre_monthly_metrics: [
        (JAN_1, "drama", 7, 3, 3.5714, 1.0),
        (JAN_1, "war", 7, 3, 3.5714, 1.0),
        (FEB_1, "drama", 1, 1, 1.0, 0.25),
        (FEB_1, "war", 3, 2, 3.1667, 0.75),
        (FEB_1, None, 1, 1, 2.0, 0.25),
    ],
    analytics.top_rated_by_genre: [
        ("drama", 1, 1, ONE, 8, 3.123737),
        ("war", 1, 1, ONE, 8, 3.123737),
        ("war", 2, 2, TWO, 3, 3.074405),
    ],
    analytics.release_year_metrics: [(1999, 2, 1, 8, 3.25), (None, 1, 1, 3, 3.0)],
    analytics.rater_profiles: [
        (1, 5, 2, 4, JAN_1, FEB_4, 2, 2.8, (4 * 23 / 7 + 2) / 5),
        (2, 2, 1, 2, JAN_1, FEB_4, 1, 3.0, 23 / 7),
        (3, 1, 1, 1, JAN_1, JAN_1, 1, 5.0, 23 / 7),
        (4, 2, 1, 2, FEB_4, FEB_5, 1, 4.25, 4.25),
    ],
    analytics.rater_cohort_retention: [
        (JAN_1, 0, 3, 3, 1.0),
        (JAN_1, 1, 2, 3, 2 / 3),
        (FEB_1, 0, 2, 2, 1.0),
    ],
    quality.catalog_key_conflicts: [(1, 2, 2, ONE, "Drama| drama|War", 8, 8)],
}


def assert_rows(df, expected):
    def round_floats(row):
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    actual = (row.values() for row in df.toArrow().to_pylist())
    assert sorted(map(round_floats, actual), key=repr) == sorted(
        map(round_floats, expected), key=repr
    )


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("by_hand"), ratings=RATINGS, movies=MOVIES
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **feeds: job(spark, write_feeds(tmp_path, **feeds))


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_results(spark, feeds, job):
    assert_rows(job(spark, feeds), EXPECTED[job])


def test_computes_mean_changes_popularity_and_stability_from_gold_only(spark, feeds):
    gold = analytics.scan_gold_parquet(spark, feeds)
    assert_rows(series.compute_mean_changes(gold), EXPECTED[analytics.daily_avg_change])
    assert_rows(
        popularity.most_rated(gold, top=1), [(JAN_1, 1, 7, 1), (FEB_1, 2, 2, 1)]
    )
    expected = [
        (movie, *metrics) for movie, _, *metrics in EXPECTED[analytics.rating_stability]
    ]
    assert_rows(series.compute_rating_stability(gold), expected)


def test_date_range_prunes_month_partitions_of_merged_gold(spark, feeds, warehouse):
    ratings, movies = read_tables(spark, feeds, "ratings", "movies")
    for batch_id in range(2):
        warehouse.apply(
            Batch("ratings", batch_id), merge_gold, ratings, movie_catalog(movies)
        )
    gold = read_gold(spark, f"{warehouse.root}/{GOLD.folder}", between=(JAN_7, JAN_8))
    assert_rows(
        gold, [(JAN_7, 1, ONE, 2, 2.0, 2.0, 2.0), (JAN_8, 1, ONE, 6, 3.0, 3.0, 3.0)]
    )
    assert all("2024-01-01" in file for file in gold.inputFiles())


def test_example_queries_break_ties_by_movie_id(run):
    ratings = [
        rating(movie=movie, at="2024-01-08") for movie in (None, *range(1, 22), 21)
    ]
    ratings += [rating(at=None), rating(at="2024-01-07")] * 3
    feeds = {
        "ratings": ratings,
        "movies": [(movie, str(movie), "") for movie in range(22)],
    }
    latest = run(analytics.latest_daily_metrics, **feeds).collect()
    assert latest == [
        (JAN_8, movie, str(movie), 1, 4.0, 4.0, 4.0) for movie in range(1, 21)
    ]
    top = run(analytics.sql_top_daily_movies, **feeds).collect()
    assert top == [
        (JAN_8, "21", 4.0, 2),
        *((JAN_8, str(movie), 4.0, 1) for movie in range(1, 20)),
    ]


def make_daily_ratings(movie, *groups):
    """Build a movie's rating rows from (day, count, value) tuples."""
    return [
        rating(1, movie, value, str(day))
        for day, count, value in groups
        for _ in range(count)
    ]


def test_spike_requires_ten_ratings_and_five_times_28_day_baseline(run):
    jan_30 = date(2024, 1, 30)
    ratings = make_daily_ratings(
        1, (JAN_1, 56, 4.0), (JAN_29, 10, 1.0)
    ) + make_daily_ratings(3, (JAN_1, 9, 4.0))
    ratings += make_daily_ratings(
        2, (JAN_1, 57, 4.0), (JAN_29, 10, 1.0), (jan_30, 10, 2.0)
    )
    assert_rows(
        run(analytics.rating_spike_days, ratings=ratings),
        [
            (1, JAN_1, 56, 4.0, 0, None),
            (1, JAN_29, 10, 1.0, 56, 4.0),
            (2, JAN_1, 57, 4.0, 0, None),
            (2, jan_30, 10, 2.0, 10, 1.0),
        ],
    )


def test_change_point_requires_ten_ratings_per_segment_and_breaks_ties_by_earliest_date(
    run,
):
    ratings = make_daily_ratings(
        1, (JAN_1, 10, 1.0), (JAN_7, 10, 2.0), (JAN_8, 10, 1.0)
    )
    ratings += make_daily_ratings(2, (JAN_1, 9, 1.0), (JAN_7, 30, 5.0))
    change_points = run(analytics.rating_change_points, ratings=ratings)
    assert_rows(change_points, [(1, JAN_7, 10, 1.0, 20, 1.5, 1.666667)])


def make_loads(count):
    start = parse_utc("2024-01-01")
    return [
        (key, start + timedelta(days=key // 2), None, None, None, None)
        for key in range(count)
    ]


def test_quality_gates_report_first_failure_per_run_and_pass_at_exactly_99_percent(run):
    values = {
        1: [NAN],
        2: [4.0] * 98 + [None],
        3: [4.0, 4.0, 0.0],
        4: [4.0] * 99 + [None],
    }
    ratings = [rating(value=value, run=key) for key in values for value in values[key]]
    assert_rows(
        run(quality.dq_gates_per_run, ratings=ratings, ingest_runs=make_loads(2)),
        [
            (0, 0, 0, None, None, "bronze_ratings_rows"),
            (1, 1, 0, 100.0, 0.0, "silver_rows"),
            (2, 99, 98, 98.989899, 98.989899, "dq_completeness_rating_pct"),
            (3, 3, 2, 100.0, 66.666667, "dq_valid_rating_range_pct"),
            (4, 100, 99, 99.0, 99.0, None),
        ],
    )


def test_freshness_passes_at_exactly_24_hours_and_fails_before_first_load(run):
    times = ("2024-01-01 12:30", "2024-01-03 12:00", "2024-01-05 12:00:01")
    timeline = run(
        quality.dq_freshness_timeline, ratings=[rating(ingested=ts) for ts in times]
    )
    checks = [(None, False), (23.5, True), (0.0, True), (24.0, True), (48.0, False)]
    expected = [
        (date(2024, 1, day), *check) for day, check in enumerate(checks, start=1)
    ]
    assert_rows(timeline.drop("last_ingested_at"), expected)


def test_late_arrival_bucket_boundaries(run):
    delays = (-1, 0, 86_400, 86_401, 604_800, 604_801)
    ratings = [
        rating(at=epoch("2024-01-15") - delay, ingested="2024-01-15")
        for delay in delays
    ]
    ratings += [rating(at=None), rating(value=9.0, at="2020-01-01")]
    profile = run(quality.late_arrival_profile, ratings=ratings)
    assert_rows(profile, [(1, 8, 1, 1, 2, 2, 2, 5, JAN_7)])


def test_drift_rounds_up_to_half_stars_and_buckets_invalid_ratings_together(run):
    values = {1: [4.0, None], 2: [3.75, NAN], 5: [4.0, 4.0, 4.0, 4.25]}
    ratings = [rating(value=value, run=key) for key in values for value in values[key]]
    drift = run(quality.rating_distribution_drift, ratings=ratings)
    assert_rows(drift, [(1, 2, 0, None), (2, 2, 2, 0.0), (5, 4, 4, 0.5)])


def test_volume_is_normal_from_half_to_twice_the_median_of_fourteen_loads(run):
    counts = [4] * 14 + [2, 8, 1, 9, 0]
    ratings = [
        rating(run=key) for key, count in enumerate([*counts, 3]) for _ in range(count)
    ]
    statuses = ["unknown"] * 14 + ["normal", "normal", "low", "high", "low"]
    assert_rows(
        run(quality.run_volume_anomalies, ratings=ratings, ingest_runs=make_loads(19)),
        list(zip(range(19), counts, [None] * 14 + [4.0] * 5, statuses)),
    )


def test_coverage_distinguishes_orphan_untitled_and_unrated_movies(run):
    ratings = [
        rating(user, movie) for user in (1, 1, None) for movie in (1, 2, 3, None)
    ]
    movies = [
        (2, None, "x"),
        (3, "", "x"),
        (3, None, "x"),
        (4, "Four", "x"),
        (None, "No id", "x"),
    ]
    coverage = run(
        quality.catalog_coverage, ratings=[*ratings, rating(1, 4, 0.0)], movies=movies
    )
    assert_rows(
        coverage, [(1, "orphan", 3, 1), (2, "untitled", 3, 1), (4, "unrated", 0, 0)]
    )


def test_snapshot_diff_is_case_sensitive_and_treats_null_as_empty(run):
    movies = [(1, "Same", ""), (2, "case", "x"), (3, "Gone", "x")]
    lines = list(
        enumerate(["1,Same,", "1,Twice,x", "2,Case,x", "4,New", "bad,No id,x"])
    )
    assert_rows(
        run(quality.catalog_snapshot_diff, movies=movies, movie_lines=lines),
        [
            (2, "changed", "case", "x", "Case", "x"),
            (3, "removed", "Gone", "x", None, None),
            (4, "added", None, None, "New", None),
        ],
    )


def test_duplicate_titles_ignore_only_case_and_spacing(run):
    titles = ["É b", " é  B ", "e\u0301 b", " ", ""]
    movies = [(movie, title, "") for movie, title in enumerate(titles)]
    duplicates = run(
        quality.duplicate_titles, movies=movies, ratings=[rating(movie=1)] * 2
    )
    assert_rows(duplicates, [(0, "É b", 0, 2, 0, 2), (1, " é  B ", 0, 2, 2, 2)])


def test_classifies_repeated_ratings_as_resent_conflicting_or_rerated(run):
    ratings = [rating(at=None)] * 4 + [
        rating(value=value, at=5) for value in (1.0, 2.0, 3.0)
    ]
    ratings += [rating(user=2), rating(user=None), rating(movie=2)]
    assert_rows(
        run(quality.repeated_ratings_report, ratings=ratings), [(1, 8, 2, 3, 2, 1)]
    )


def test_profile_counts_null_and_nan_as_distinct_but_excludes_them_from_min_max_and_mode(
    run,
):
    ratings = [rating(2, None, NAN, 7)] * 2 + [
        rating(1, None, value, 7) for value in (None, 9.0)
    ]
    assert rows(run(quality.bronze_column_profile, ratings=ratings)).keys() == {
        ("user_id", 4, 0, 0, 2, 1.0, 2.0, 1.0, 2),
        ("movie_id", 4, 4, 0, 1, None, None, None, 0),
        ("rating", 4, 1, 2, 3, 9.0, 9.0, 9.0, 1),
        ("rating_ts", 4, 0, 0, 1, 7.0, 7.0, 7.0, 4),
    }
