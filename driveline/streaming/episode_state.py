"""One state entry per disk: its days in service, and the failure episodes that they make."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from driveline.schema import CAPACITY, DATE, FAILURE, KEY, MODEL
from driveline.sources.snapshots import FILE_PATH, LOADED_AT

CHANGES = f"{KEY} STRING, failure_day INT, start_day INT, {MODEL} STRING, removed BOOLEAN, revision BIGINT"


def episodes_of(days: Iterable[tuple[int, tuple]], start: int | None = None) -> tuple[dict[int, tuple], int | None]:
    """Episodes (failure day: start day and model) among ``days`` in order, and the start still open after them.

    ``start`` is what was open before them.
    """
    found = {}
    for day, (*_, model, _, failure) in days:
        if failure != 1:
            start = day if start is None else start
        elif start is not None:
            found[day], start = (start, model), None
    return found, start


def _newer(a: Iterable, b: Iterable) -> bool:
    """Whether ``a`` counts and not ``b``, of two delivered rows of a disk and day: the greatest does, nulls first."""
    return [(x is not None, x) for x in a] > [(x is not None, x) for x in b]


class DiskEpisodes(StatefulProcessor):
    """Emits a disk's episodes as their failure rows arrive, and corrects them when a late or replaced day changes them.

    The days that a batch brings are stored as one entry, since every call to the
    state store takes longer than reading or writing a month of days. Later
    entries replace the days of earlier ones.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getListState("days", "versions STRING")
        self.tail = handle.getValueState("tail", "last_day INT, open_start INT, revision BIGINT")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new: dict[int, tuple] = {}
        for _, day, *version in rows:
            if day not in new or _newer(version, new[day]):
                new[day] = tuple(version)
        last, start, revision = self.tail.get() or (None, None, 0)
        if last is None or min(new) > last:
            before, (after, start) = {}, episodes_of(sorted(new.items()), start)
        else:
            stored = {day: tuple(version) for (entry,) in self.days.get() for day, version in json.loads(entry)}
            before, _ = episodes_of(sorted(stored.items()))
            new = {day: v for day, v in new.items() if day not in stored or _newer(v, stored[day])}
            after, start = episodes_of(sorted((stored | new).items()))
        if new:
            self.days.appendValue((json.dumps(list(new.items())),))
        self.tail.update((max([*new, last] if last is not None else new), start, revision + 1))
        for day in sorted(before.keys() | after.keys()):
            if before.get(day) != after.get(day):
                first, model = after.get(day, (None, None))
                yield Row(**{KEY: key[0], "failure_day": day, "start_day": first, MODEL: model, "removed": day not in after, "revision": revision})

    def close(self) -> None:
        pass


def episode_changes(rows: DataFrame) -> DataFrame:
    """Changes to the episode log (see CHANGES) as a stream, from a stream of snapshot rows, repeats included."""
    loaded, capacity, failure = F.unix_micros(LOADED_AT).alias("loaded"), F.col(CAPACITY).cast("bigint").alias(CAPACITY), F.col(FAILURE).cast("int").alias(FAILURE)
    few = rows.select(KEY, F.unix_date(DATE).alias("day"), loaded, FILE_PATH, MODEL, capacity, failure)  # the day's version last
    return few.groupBy(KEY).transformWithState(DiskEpisodes(), CHANGES, "Append", "None")


def current_episodes(changes: DataFrame) -> DataFrame:
    """The episodes that a log of changes amounts to."""
    last = F.max_by(F.struct("start_day", MODEL, "removed"), "revision").alias("last")
    kept = changes.groupBy(KEY, "failure_day").agg(last).where("NOT last.removed")
    date = F.date_from_unix_date
    return kept.select(KEY, F.col("last." + MODEL).alias(MODEL), date("last.start_day").alias("start_date"), date("failure_day").alias("failure_date"))
