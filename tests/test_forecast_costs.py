"""Tests that the NAV forecast limits rows per task, using synthetic prices."""

from datetime import date, timedelta

from fundloom.models import nav_forecast
from fundloom.schemas import TICKS
from tests.costs import stages_run
from tests.support import assert_same_rows, make_table


def test_task_count_scales_with_input_without_changing_forecasts(spark, monkeypatch):
    days = [date(2021, 1, 1) + timedelta(day) for day in range(15)]
    ticks = make_table(
        spark,
        TICKS,
        [(str(fund), day, 50 + day.day % 4) for fund in range(400) for day in days],
    )
    expected = nav_forecast.forecast_nav_range(ticks)
    monkeypatch.setattr(nav_forecast, "TICKS_PER_TASK", 200, raising=False)
    with stages_run(spark) as stages:
        actual = nav_forecast.forecast_nav_range(ticks)
    assert (
        max(stage.rows_received / stage.tasks for stage in stages if stage.tasks) == 200
    )
    assert_same_rows(actual, expected)
