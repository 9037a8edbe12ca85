import random

from driveline.operators import episodes as ep
from driveline.sources.snapshots import snapshot_rows_internal
from tests.fleet_fixtures import EXPECTED_EPISODES, label_fleet


def test_hand_worked_episodes(spark):
    drive_days, day_files = label_fleet(spark)
    rows, _ = snapshot_rows_internal(drive_days, day_files)
    got = {(r.serial_number, r.start_date, r.failure_date) for r in ep.failure_episodes(rows).collect()}
    assert got == EXPECTED_EPISODES


def _log(spark, rows):
    # episode rows made up for the test: (serial, model, start text, failure text)
    return spark.createDataFrame(rows, "serial_number STRING, model STRING, start_date STRING, failure_date STRING")


def _fixture_log(spark):
    return ep.episodes_as_log_rows(ep.failure_episodes(snapshot_rows_internal(*label_fleet(spark))[0]))


def test_trimmed_mean_of_hand_worked_episodes(spark):
    lengths = ep.episode_lengths(_fixture_log(spark))
    got = {r.model: r.percentile for r in ep.trimmed_lifetime_by_model(lengths, 0.9).collect()}
    assert got == {"X": 2.0, "Y": 1.0}


def test_trimmed_mean_empty_when_k_is_zero(spark):
    lengths = ep.episode_lengths(_log(spark, [("S1", "M", "2021-01-01 00:00:00", "2021-01-05 00:00:00")]))
    assert ep.trimmed_lifetime_by_model(lengths, 0.9).count() == 0


def test_floor_in_double(spark):
    rows = [(f"S{i}", "M", "2021-01-01 00:00:00", f"2021-0{1 + i % 9}-0{1 + i % 9} 00:00:00") for i in range(90)]
    ranked = ep.rank_lifetimes(ep.episode_lengths(_log(spark, rows)))
    assert ep.shortest_fraction(ranked, 0.7).count() == 62


def test_trimmed_mean_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        start = rnd.randint(1, 20)
        length = rnd.choice([0, 1, 1, 2, 3, 5, 8, 13, 40])
        model = rnd.choice(["A", "B", "C", None])
        rows.append((f"S{i % 37}", model, f"2021-01-{start:02d} 00:00:00", f"2021-03-{start:02d} 00:00:00" if length > 30 else f"2021-01-{min(start + length, 28):02d} 00:00:00"))
    rows += rows[:25]  # rerun repeats
    lengths = ep.episode_lengths(_log(spark, rows))
    local = sorted(
        ((r.diff, r.model is not None, r.model or "", r.serial_number, r.failure_date) for r in lengths.collect())
    )
    for p in (0.9, 0.5, 1.0):
        k = int(len(local) * p)
        kept = local[:k]
        want = {}
        for d, has, m, *_ in kept:
            want.setdefault(m if has else None, []).append(d)
        want = {m: sum(v) / len(v) for m, v in want.items()}
        got = {r.model: r.percentile for r in ep.trimmed_lifetime_by_model(lengths, p).collect()}
        assert got.keys() == want.keys()
        for m in want:
            assert abs(got[m] - want[m]) < 1e-9


def test_mean_equals_trimmed_with_p_one(spark):
    rows = [("S1", "A", "2021-01-01 00:00:00", "2021-01-11 00:00:00"), ("S2", None, "2021-01-01 00:00:00", "2021-01-03 00:00:00"),
            ("S3", "A", "2021-01-01 00:00:00", "2021-01-02 00:00:00")]
    lengths = ep.episode_lengths(_log(spark, rows))
    trimmed = {r.model: r.percentile for r in ep.trimmed_lifetime_by_model(lengths, 1.0).collect()}
    mean = {r.model: r.mean_days for r in ep.mean_lifetime_by_model(lengths).collect()}
    assert trimmed == mean


def test_dedupe_log_rules(spark):
    rows = [
        ("S1", None, "2021-01-02 00:00:00", "2021-02-01 00:00:00"),
        ("S1", "B", "2021-01-02 00:00:00", "2021-02-01 00:00:00"),
        ("S1", "A", "2021-01-02 00:00:00", "2021-02-01 00:00:00"),
        ("S1", "Z", "2021-01-01 00:00:00", "2021-02-01 00:00:00"),
        ("S2", "A", "not a date", "2021-02-01 00:00:00"),
        ("S2", None, "2021-01-05 00:00:00", "2021-02-01 00:00:00"),
    ]
    got = {(r.serial_number, r.model, str(r.start_date)) for r in ep.dedupe_episode_log(_log(spark, rows)).collect()}
    assert got == {("S1", "Z", "2021-01-01"), ("S2", None, "2021-01-05")}


def test_percentiles_within_rank_tolerance(spark, mid_tables):
    from driveline.plans.lifetimes import _log_lengths

    lengths = _log_lengths(spark, mid_tables)
    by_model = {}
    for r in lengths.select("model", "diff").collect():
        by_model.setdefault(r.model, []).append(r.diff)
    got = ep.lifetime_percentiles_by_model(lengths).collect()
    assert len(got) == 2 * len(by_model)
    import math

    for r in got:
        values = sorted(by_model[r.model])
        n = len(values)
        assert r.episodes == n
        exact_pos = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.lifetime_days]
        assert ranks and min(abs(k - exact_pos) for k in ranks) <= 0.01 * n + 1e-9
