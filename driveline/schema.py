"""Column names shared by the fleet jobs."""

from __future__ import annotations

import re

KEY = "serial_number"
DATE = "date"
FAILURE = "failure"
MODEL = "model"
CAPACITY = "capacity_bytes"
LABEL = "hard_live_cost"

# Base columns of a daily snapshot file, in file order.
BASE_COLUMNS = [DATE, KEY, MODEL, CAPACITY, FAILURE]

# A day file must carry these columns to be read at all.
REQUIRED_COLUMNS = [KEY, FAILURE]

# Days of life added, instead of one, for a disk still healthy on the last day.
SURVIVOR_BONUS = 2000

_SMART = re.compile(r"^smart_(\d+)_(normalized|raw)$")


def is_smart(name: str) -> bool:
    return _SMART.match(name) is not None


def smart_order(names) -> list[str]:
    """SMART column names ordered as in the training table: normalized then raw, by attribute."""
    picked = [n for n in dict.fromkeys(names) if is_smart(n)]

    def key(n: str):
        attr, kind = _SMART.match(n).groups()
        return (0 if kind == "normalized" else 1, int(attr))

    return sorted(picked, key=key)


def smart_columns_of(df) -> list[str]:
    """The SMART columns a DataFrame carries, in training-table order."""
    return smart_order(df.columns)
