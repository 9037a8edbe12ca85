import datetime as dt
import os
import random
import time
from unittest.mock import MagicMock

from pyspark.sql import Row
from pyspark.sql import functions as F

from driveline.operators import episodes as ep
from driveline.sources.snapshots import header_smart_columns, read_snapshot_tree, snapshot_rows_internal
from driveline.streaming import snapshot_streams as ss
from driveline.streaming.episode_state import DiskEpisodes
from tests.fleet_fixtures import DAY_FILES_SCHEMA, DRIVE_DAYS_SCHEMA, HEADER, day_path
from tests.helpers import bag_of


def _fleet(spark, seed=2, disks=25, days=10):
    """A made-up fleet whose day files load out of order, with re-delivered copies."""
    rnd = random.Random(seed)
    start = dt.date(2023, 3, 1)
    rows, files = [], []
    for d in range(days):
        day = start + dt.timedelta(days=d)
        lag = 6 if d in (2, 5) else 1  # two days arrive late
        load = dt.datetime.combine(day + dt.timedelta(days=lag), dt.time(2))
        files.append((day_path(day), f"{day}.csv", "fleet/data_Q1_2023", 1, load, HEADER))
        for s in range(disks):
            if rnd.random() < 0.25:
                continue
            f = rnd.choice([0, 0, 0, 1, None])
            rows.append((day, f"D{s}", "M", 1, f, rnd.random(), rnd.random(), rnd.randint(0, 5), rnd.randint(0, 5), day_path(day), load))
        if d == 4:
            again = dt.datetime.combine(day + dt.timedelta(days=8), dt.time(5))
            path = f"fleet/data_Q1_2023/{day} (1).csv"
            files.append((path, f"{day} (1).csv", "fleet/data_Q1_2023", 1, again, HEADER))
            for s in range(0, disks, 3):
                rows.append((day, f"D{s}", "M", 1, 1, 0.5, 0.5, 9, 9, path, again))
    return spark.createDataFrame(rows, DRIVE_DAYS_SCHEMA), spark.createDataFrame(files, DAY_FILES_SCHEMA)


def _land(spark, drive_days, landing, first=None, last=None):
    """Write each delivered file as one arrival file, modification times in load order."""
    order = sorted({(r.loaded_at, r.file_path) for r in drive_days.select("loaded_at", "file_path").distinct().collect()})
    base = time.time() - 5000
    for k, (_, path) in enumerate(order):
        if (first is not None and k < first) or (last is not None and k >= last):
            continue
        out = f"{landing}/arrival={k:04d}"
        drive_days.where(drive_days.file_path == path).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.utime(os.path.join(out, f), (base + k, base + k))
    return len(order)


def _run_all(spark, scratch, runner, batch_answer, split=True):
    drive_days, day_files = _fleet(spark)
    smart = header_smart_columns(day_files, drive_days)
    landing, state, ckpt = scratch + "/landing", scratch + "/state", scratch + "/ckpt"
    total = _land(spark, drive_days, landing, last=5 if split else None)
    glob = landing + "/arrival=*"
    runner(spark, glob, day_files, smart, state, ckpt)
    if split:
        _land(spark, drive_days, landing, first=5)
    got = runner(spark, glob, day_files, smart, state, ckpt)
    assert total > 5
    assert bag_of(got.collect()) == bag_of(batch_answer(drive_days, day_files, smart).collect())


def test_stream_episodes_equal_batch_after_restart(spark, scratch):
    def runner(spark, glob, day_files, smart, state, ckpt):
        return ss.failure_episodes_stream(spark, glob, day_files, state, ckpt, files_per_trigger=2)

    def batch(drive_days, day_files, smart):
        return ep.failure_episodes(snapshot_rows_internal(drive_days, day_files)[0])

    _run_all(spark, scratch, runner, batch)


def test_stream_counts_equal_batch(spark, scratch):
    def runner(spark, glob, day_files, smart, state, ckpt):
        return ss.appearance_counts_stream(spark, glob, day_files, smart, state, ckpt, files_per_trigger=3)

    def batch(drive_days, day_files, smart):
        rows, _ = snapshot_rows_internal(drive_days, day_files)
        return rows.groupBy("serial_number").count().withColumnRenamed("count", "cost_failure")

    _run_all(spark, scratch, runner, batch)


def test_stream_compaction_equals_batch(spark, scratch):
    table = scratch + "/table"

    def runner(spark, glob, day_files, smart, state, ckpt):
        return ss.compact_stream(spark, glob, day_files, smart, state, table, ckpt, files_per_trigger=3)

    def batch(drive_days, day_files, smart):
        return read_snapshot_tree(drive_days, day_files).drop("file_path")

    _run_all(spark, scratch, runner, batch, split=False)


def test_rows_count_once_however_late_their_file_is_listed(spark, scratch):
    """Most files are listed batches before or after their rows arrive, and the streams stop in between."""
    drive_days, day_files = _fleet(spark, seed=5)
    landing, lists = scratch + "/landing", scratch + "/lists"
    order = [r.file_path for r in day_files.orderBy("modified_at").collect()]
    base = time.time() - 5000

    def list_files(paths):
        for path in paths:
            k = order.index(path)
            day_files.where(day_files.file_path == path).coalesce(1).write.parquet(f"{lists}/k={k:04d}")
            for f in os.listdir(f"{lists}/k={k:04d}"):
                os.utime(f"{lists}/k={k:04d}/{f}", (base + k, base + k))

    smart = header_smart_columns(day_files, drive_days)
    listing = spark.readStream.schema(DAY_FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(lists + "/k=*")
    for rows_until, files_until in ((4, 1), (6, 9), (None, None)):
        done_rows = len(os.listdir(landing)) if os.path.exists(landing) else 0
        done_files = len(os.listdir(lists)) if os.path.exists(lists) else 0
        _land(spark, drive_days, landing, first=done_rows, last=rows_until)
        list_files(order[done_files:files_until])
        episodes = ss.failure_episodes_stream(spark, landing + "/arrival=*", listing, scratch + "/e", scratch + "/ec", files_per_trigger=2)
        counts = ss.appearance_counts_stream(spark, landing + "/arrival=*", listing, smart, scratch + "/c", scratch + "/cc", files_per_trigger=3)
    rows = snapshot_rows_internal(drive_days, day_files)[0]
    assert bag_of(episodes.collect()) == bag_of(ep.failure_episodes(rows).collect())
    assert bag_of(counts.collect()) == bag_of(rows.groupBy("serial_number").count().collect())


def test_a_batch_stores_no_more_files_than_its_tasks_write(spark, scratch):
    """Ten days in one batch lie together in the history, and counting keeps no readings there."""
    drive_days, day_files = _fleet(spark)
    smart = header_smart_columns(day_files, drive_days)
    _land(spark, drive_days, scratch + "/landing")
    ss.appearance_counts_stream(spark, scratch + "/landing/arrival=*", day_files, smart, scratch + "/state", scratch + "/ckpt", files_per_trigger=20)
    stored = spark.read.parquet(scratch + "/state/history")
    assert stored.select("date").distinct().count() == 10
    assert len(stored.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert not set(smart) & set(stored.columns)


def test_compaction_reads_back_only_days_delivered_again(spark, scratch, monkeypatch):
    drive_days, day_files = _fleet(spark)
    smart = header_smart_columns(day_files, drive_days)
    _land(spark, drive_days, scratch + "/landing")
    read, current_rows = [], ss.hs.current_rows
    monkeypatch.setattr(ss.hs, "current_rows", lambda *args: read.append(args[-1]) or current_rows(*args))
    ss.compact_stream(spark, scratch + "/landing/arrival=*", day_files, smart, scratch + "/state", scratch + "/table", scratch + "/ckpt", files_per_trigger=4)
    assert read == [[dt.date(2023, 3, 5)]]


def test_a_batch_of_days_costs_a_disk_few_calls_to_the_state_store():
    handle, processor = MagicMock(), DiskEpisodes()
    handle.getValueState.return_value.get.return_value = None
    processor.init(handle)
    rows = [Row(serial_number="D", day=d, loaded=d, file_path="f", model="M", capacity_bytes=1, failure=int(d == 29)) for d in range(30)]
    assert [(r.start_day, r.failure_day) for r in processor.handleInputRows(("D",), iter(rows), None)] == [(0, 29)]
    states = (handle.getValueState, handle.getListState, handle.getMapState)
    assert sum(len(s.return_value.method_calls) for s in states) <= 3


def test_rows_of_listed_files_pass_without_being_kept(spark, scratch):
    """Every file is listed in the first batch, some long before their rows are loaded."""
    drive_days, day_files = _fleet(spark)
    smart = header_smart_columns(day_files, drive_days)
    _land(spark, drive_days, scratch + "/landing")
    early = day_files.withColumn("modified_at", F.expr("modified_at - INTERVAL 100 DAYS"))
    early.write.parquet(scratch + "/lists")
    listing = spark.readStream.schema(DAY_FILES_SCHEMA).parquet(scratch + "/lists")
    counts = ss.appearance_counts_stream(spark, scratch + "/landing/arrival=*", listing, smart, scratch + "/state", scratch + "/ckpt", files_per_trigger=4)
    rows = snapshot_rows_internal(drive_days, day_files)[0]
    assert bag_of(counts.collect()) == bag_of(rows.groupBy("serial_number").count().collect())
    assert not os.path.exists(scratch + "/ckpt/state")
    assert spark.read.parquet(scratch + "/state/waiting").count() == 0
