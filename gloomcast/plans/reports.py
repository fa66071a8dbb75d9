"""Jobs that analyze the history and save the results under the lake's ``reports`` directory."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from gloomcast.functions.dates import date_range_filter
from gloomcast.models import weather_models
from gloomcast.models.least_squares import INTERCEPT
from gloomcast.operators import dashboard, statistics
from gloomcast.operators.relational import union_by_name
from gloomcast.runtime import cached, run_concurrently
from gloomcast.sources.lake import Lake

logger = logging.getLogger(__name__)


def write_analysis_report(
    lake: Lake, history: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Write the correlations, rainy vs. dry comparison and regression as one long-format table."""
    history = history.filter(date_range_filter("date", start, end))
    pearson = _build_report_section(
        "pearson",
        statistics.pearson_screen(history),
        [("variable", name, name) for name in ("n", "r", "p_value")],
    )
    cohort = _build_report_section(
        "cohort",
        statistics.two_sample_ttest(statistics.summarize_cohorts(history)),
        [
            *[("'rainy'", name, f"{name}_rainy") for name in ("n", "mean", "std")],
            *[("'dry'", name, f"{name}_dry") for name in ("n", "mean", "std")],
            *[("'comparison'", name, name) for name in ("ratio", "p_value")],
        ],
    )
    # Model-level metrics repeat on every term's row, so read them from the intercept row only.
    model_term = f"IF(term = '{INTERCEPT}', 'model', NULL)"
    regression = _build_report_section(
        "regression",
        weather_models.weather_regression(history),
        [
            ("term", "coefficient", "coefficient"),
            (model_term, "n", "n"),
            (model_term, "r2", "r2"),
        ],
    )
    return lake.save_report(
        "analysis", union_by_name([pearson, cohort, regression])
    ).read()


def _build_report_section(
    name: str, results: DataFrame, metrics: list[tuple[str, str, str]]
) -> DataFrame:
    """Unpivot ``results`` to long format. Each metric is (term expression, statistic name, column)."""
    stack_args = ", ".join(
        f"{term}, '{label}', double({column})" for term, label, column in metrics
    )
    return results.selectExpr(
        f"'{name}' AS section",
        f"stack({len(metrics)}, {stack_args}) AS (term, statistic, value)",
    ).filter("term IS NOT NULL")


def refresh_dashboard(
    lake: Lake,
    history: DataFrame,
    start: date | None = None,
    end: date | None = None,
    cities: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Recompute all panels with the same filter, save a table for each, and return the tables.

    The columns that the panels use are cached, so the history is scanned only once.
    """
    panel_data = history.select(*dashboard.PANEL_COLUMNS)
    scored = dashboard.dashboard_filter(panel_data, start, end, cities)

    def refresh_panel(name: str) -> DataFrame:
        return lake.save_report(
            f"dashboard/{name}", dashboard.PANELS[name](scored)
        ).read()

    with cached(scored):
        logger.info("the panels cover %d city-days", scored.count())
        panels = run_concurrently(
            lake.spark, *[partial(refresh_panel, name) for name in dashboard.PANELS]
        )
    return dict(zip(dashboard.PANELS, panels, strict=True))


def run_regression_holdout(
    lake: Lake, history: DataFrame, days: int = weather_models.HOLDOUT_DAYS
) -> DataFrame:
    """Fit and save the weather model, holding out the last ``days`` days, then score the holdout."""
    training, holdout = weather_models.split_by_date(history, days)
    saved_model = lake.save_report(
        "weather_model", weather_models.fit_weather_model(training)
    )
    return weather_models.apply_weather_model(holdout, saved_model.read())
