"""A rollup scales its task count, rather than its task size, as the daily input grows."""

from reeltally.analytics.series import period_rollup


def test_rollup_task_count_scales_with_input_size(tasks_by_movie):
    assert tasks_by_movie(period_rollup, 10) == 2
    assert tasks_by_movie(period_rollup, 2_000) >= 30
