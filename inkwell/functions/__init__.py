"""Column expressions shared by the models: keys, money, ratios and calendar helpers."""

from inkwell.functions.keys import surrogate_key, batch_hash, batch_row_id, batch_session_id
from inkwell.functions.money import pence_to_pounds, safe_divide, cpm, MONEY, MONEY_SUM
from inkwell.functions.calendar import day_of, month_start, week_start, hour_start

__all__ = [
    "surrogate_key", "batch_hash", "batch_row_id", "batch_session_id",
    "pence_to_pounds", "safe_divide", "cpm", "MONEY", "MONEY_SUM",
    "day_of", "month_start", "week_start", "hour_start",
]
