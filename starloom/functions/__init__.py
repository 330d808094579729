"""Column expressions: surrogate keys, change predicates, text lengths and calendar columns."""

from starloom.functions.calendar import calendar_columns, date_spine, dim_date
from starloom.functions.change import any_changed, conditional_touch, null_transition, value_changed
from starloom.functions.keys import key_text, surrogate_key
from starloom.functions.text import trimmed_length

__all__ = [
    "any_changed",
    "calendar_columns",
    "conditional_touch",
    "date_spine",
    "dim_date",
    "key_text",
    "null_transition",
    "surrogate_key",
    "trimmed_length",
    "value_changed",
]
