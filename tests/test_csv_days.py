import datetime as dt
import os
from driveline.sources.csv_days import read_day_files
from driveline.sources.snapshots import read_snapshot_tree


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def _tree(root):
    # made-up day files: drifting and reordered headers, a truncated copy, a nested folder and junk
    _write(root, "fleet/data_Q1_2023/2023-01-01.csv",
           "date,serial_number,model,capacity_bytes,failure,smart_9_normalized,smart_9_raw\n"
           "2023-01-01,A,M1,4000,0,100.0,10\n2023-01-01,B,\"M, two\",8000,0,99.5,20\n")
    _write(root, "fleet/data_Q1_2023/2023-01-02.csv",
           "smart_9_raw,failure,serial_number,date,model,capacity_bytes\n"
           "11,0,A,2023-01-02,M1,4000\n,1,B,2023-01-02,M2,\n")
    _write(root, "fleet/data_Q1_2023/2023-01-03.csv.partial",
           "date,serial_number,model,capacity_bytes,failure\n2023-01-03,A,M1,4000,0\n")
    _write(root, "fleet/data_Q1_2023/late/2023-01-03.csv",
           "date,serial_number,model,capacity_bytes,failure,smart_9_raw\n2023-01-03,A,M1,4000,1,12\n")
    _write(root, "fleet/data_Q1_2023/README.txt", "not a day file\n")


def test_binds_columns_by_name(spark, scratch):
    _tree(scratch)
    rows, listing = read_day_files(spark, scratch + "/fleet", relative_to=scratch)
    got = {(r.file_path, r.serial_number): r for r in rows.collect()}
    assert len(got) == 6
    b2 = got[("fleet/data_Q1_2023/2023-01-02.csv", "B")]
    assert (b2.date, b2.failure, b2.capacity_bytes, b2.smart_9_raw, b2.model) == (dt.date(2023, 1, 2), 1, None, None, "M2")
    a2 = got[("fleet/data_Q1_2023/2023-01-02.csv", "A")]
    assert (a2.smart_9_raw, a2.smart_9_normalized) == (11, None)
    assert got[("fleet/data_Q1_2023/2023-01-01.csv", "B")].model == "M, two"
    files = {r.file_path: r for r in listing.collect()}
    assert files["fleet/data_Q1_2023/README.txt"].header is None
    assert files["fleet/data_Q1_2023/2023-01-02.csv"].header[0] == "smart_9_raw"
    assert files["fleet/data_Q1_2023/late/2023-01-03.csv"].folder == "fleet/data_Q1_2023/late"


def test_snapshot_rows_from_raw_files(spark, scratch):
    _tree(scratch)
    rows, listing = read_day_files(spark, scratch + "/fleet", relative_to=scratch)
    snap = {(r.serial_number, r.date): r for r in read_snapshot_tree(rows, listing).collect()}
    assert set(snap) == {("A", dt.date(2023, 1, 1)), ("B", dt.date(2023, 1, 1)), ("A", dt.date(2023, 1, 2)),
                         ("B", dt.date(2023, 1, 2)), ("A", dt.date(2023, 1, 3))}
    assert snap[("A", dt.date(2023, 1, 3))].failure == 1


def test_reads_headers_of_any_width(spark, scratch):
    # a made-up file with 600 columns, the one of interest last
    names = ["serial_number", "date", "failure", *[f"x{i}" for i in range(596)], "smart_9_raw"]
    _write(scratch, "fleet/2023-01-01.csv", ",".join(names) + "\nA,2023-01-01,0," + "," * 596 + "7\n")
    rows, _ = read_day_files(spark, scratch + "/fleet", relative_to=scratch)
    assert [r.smart_9_raw for r in rows.collect()] == [7]


def _files(spark, rows):
    schema = "file_path STRING, modified_at TIMESTAMP, lines ARRAY<STRING>"
    return spark.createDataFrame([(p, dt.datetime(2023, 2, day), lines) for p, day, lines in rows], schema)


# made-up day files: a quoted model, whole numbers with a point, bad values, a disk listed twice, a corrected copy
DAY_1 = ["date,serial_number,model,capacity_bytes,failure,smart_9_raw",
         '2023-01-01,A,"M ""x"", 2",4000.0,0,16.0', "2023-01-01,B,M ,n/a,0,1.5", "2023-01-01,,M,1,0,1", "2023-1-1,C,M,1,0,1"]
DAY_2 = ["serial_number,date,failure,smart_9_raw,model", '"A",2023-01-02,0,17,M', '"A",2023-01-02,0,18,M', "B,2023-01-02,1,,M"]
DAY_3 = ["date,serial_number,failure,smart_5_raw", "2023-01-03,A,0,7", "2023-01-03,D,0,1"]
FIRST = [("d/2023-01-01.csv", 1, DAY_1), ("d/2023-01-02.csv", 2, DAY_2), ("d/README.txt", 1, ["a note"]),
         ("d/2023-01-04.csv", 3, ["date,serial_number", "2023-01-04,A"])]
NEWER = [("d/2023-01-03.csv", 4, DAY_3)]
CORRECTED = [("d/2023-01-01 (1).csv", 5, [DAY_1[0], "2023-01-01,A,M3,5000,0,3", "2023-01-01,E,M3,5000,0,"])]
