"""Column-level expressions shared by the operators."""

from tickcast.functions.dates import add_weekdays, is_weekday, weekday_position, weekdays_between
from tickcast.functions.scaling import (
    minmax_inverse,
    minmax_scale,
    nan_to_null,
    point_accuracy,
    positive_or_null,
    safe_range,
    unit_range_inverse,
)
from tickcast.functions.text import (
    MODEL_ORDER,
    canonical_model,
    day_month_year,
    fold_ticker,
    folded_ticker,
    model_rank,
    percent_text,
    run_stamp,
)

__all__ = [
    "MODEL_ORDER",
    "add_weekdays",
    "canonical_model",
    "day_month_year",
    "fold_ticker",
    "folded_ticker",
    "is_weekday",
    "minmax_inverse",
    "minmax_scale",
    "model_rank",
    "nan_to_null",
    "percent_text",
    "point_accuracy",
    "positive_or_null",
    "run_stamp",
    "safe_range",
    "unit_range_inverse",
    "weekday_position",
    "weekdays_between",
]
