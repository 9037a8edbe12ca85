import os
from driveline.sources.csv_days import read_csv_table, write_csv_table
from driveline.sources.snapshots import align_smart_schema, union_snapshots


def test_align_and_union(spark):
    a = spark.createDataFrame([("A", 1)], "serial_number STRING, smart_9_raw BIGINT")
    b = spark.createDataFrame([("B", 2.0)], "serial_number STRING, smart_9_normalized DOUBLE")
    aligned = align_smart_schema(a, ["smart_9_normalized", "smart_9_raw"])
    assert dict(aligned.dtypes)["smart_9_normalized"] == "double"
    got = {r.serial_number: (r.smart_9_raw, r.smart_9_normalized) for r in union_snapshots([a, b]).collect()}
    assert got == {"A": (1, None), "B": (None, 2.0)}


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("A", "M", 4000, 12, 2.5)], "serial_number STRING, model STRING, capacity_bytes BIGINT, smart_9_raw BIGINT, smart_9_normalized DOUBLE")
    write_csv_table(df, scratch + "/t", single_file=True)
    assert len([f for f in os.listdir(scratch + "/t") if f.endswith(".csv")]) == 1
    back = read_csv_table(spark, scratch + "/t")
    assert back.dtypes == df.dtypes and back.collect() == df.collect()
