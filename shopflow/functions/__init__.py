"""Column expressions shared by the jobs: id lists, action kinds, percent text, time labels, JSON."""

from shopflow.functions.columns import (
    action_kind,
    id_list,
    percent_text,
    touched_categories,
    mentioned_categories,
)
from shopflow.functions.timecols import (
    day_label,
    minute_label,
    minute_start,
    second_label,
    event_timestamp,
)
from shopflow.functions.jsoncols import pairs_json

__all__ = [
    "action_kind",
    "id_list",
    "percent_text",
    "touched_categories",
    "mentioned_categories",
    "day_label",
    "minute_label",
    "minute_start",
    "second_label",
    "event_timestamp",
    "pairs_json",
]
