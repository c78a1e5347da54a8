"""The monthly report scales its task count, rather than its task size, as Gold grows."""

from reeltally.analytics import published


def test_per_movie_sort_task_count_scales_with_gold_size(tasks_by_movie, monkeypatch):
    captured_inputs = []
    original_slice_in_order = published.slice_in_order

    def spy_slice_in_order(monthly_metrics, order):
        captured_inputs.append(monthly_metrics)
        return original_slice_in_order(monthly_metrics, order)

    def build_unranked_report(gold):
        published.build_monthly_report(gold)
        return captured_inputs[-1]

    monkeypatch.setattr(published, "slice_in_order", spy_slice_in_order)
    assert tasks_by_movie(build_unranked_report, 10) == 2
    assert tasks_by_movie(build_unranked_report, 2_000) >= 30
