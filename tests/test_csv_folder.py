"""A folder of CSV files read by Spark against Python's csv module."""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hailstat.plans import ingest
from hailstat.sources.csv_io import csv_fields, scan_csv_lines

NAMES = [f.name for f in ingest.CITY_FILE_SCHEMA.fields]


def made_up_lines(rng, names, n):
    """Ride lines, among them every kind of bad one; the header is the first line."""
    lines = [",".join(names)]
    for i in range(n):
        values = {"ride_id": i, "rider_id": rng.choice(["NA", 7]), "driver_id": 3, "city": "junk",
                  "pickup_at": rng.choice(["2025-03-04", "2025-03-04 08:15:00", "NA"]), "distance_mi": rng.choice(["3", "3.25", "3.2 mi"]),
                  "surge_mult": 1, "rider_rating": rng.choice(["NA", "5", "4.5", "3"]), "duration_min": rng.choice(["", "12.5"]),
                  "fare_usd": rng.choice(["9.1", "1e1"])}
        line = ",".join(str(values[c]) for c in names)
        lines.append(rng.choice([line] * 12 + ["", "  ", lines[0], line[:9], line + ',"x, y"', '"9,1",' + line, "#" * 3000,
                                               line.replace(str(i), "NA", 1), line.replace("3,", '"3",', 1)]))
    return lines


def plain_version(path, lines):
    """(good rows, bad lines) with each value parsed by Python."""
    header, good, bad = next(csv.reader([lines[0]])), [], []
    kinds = {"ride_id": int, "rider_id": int, "driver_id": int, "pickup_at": dt.datetime.fromisoformat}
    for no, line in enumerate(lines[1:], 2):
        if not line.strip():
            continue
        fields = next(csv.reader([line]))
        values, reason = {}, "header" if fields == header else "fields" if len(fields) != len(header) else None
        for name in NAMES if reason is None else ():
            text = fields[header.index(name)]
            try:
                values[name] = None if text in ("", "NA") else kinds.get(name, float)(text)
            except ValueError:
                reason = reason or f"type:{name}"
        if reason is None and values["ride_id"] is None:
            reason = "key"
        if reason is None and values["rider_rating"] not in (None, 3, 4, 5):
            reason = "rating"
        if reason:
            bad.append((path, no, reason))
        else:
            good.append((path, no, *(values[c] for c in NAMES)))
    return good, bad


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(6)
    root = tmp_path_factory.mktemp("exports")
    files = {"a/San_Francisco.csv": made_up_lines(rng, NAMES, 900), "a/Fort Worth.csv": made_up_lines(rng, NAMES, 5),
             "b/Boston.csv": made_up_lines(rng, ["city", *reversed(NAMES)], 700), "b/Austin.csv": [",".join(NAMES)]}
    for name, lines in files.items():
        (root / name).parent.mkdir(exist_ok=True)
        end = "\r\n" if "Fort" in name else "\n"
        (root / name).write_bytes((end.join(lines) + end).encode())
    return str(root), files


def test_good_and_bad_lines_equal_the_csv_module(spark, folder, tmp_path):
    root, files = folder
    good, bad = [], []
    for name, lines in files.items():
        for found, more in zip((good, bad), plain_version(name, lines), strict=True):
            found.extend(more)
    rides = ingest.ingest_city_folder(spark, root, str(tmp_path))
    assert sorted(map(repr, map(tuple, rides.drop("city").collect()))) == sorted(map(repr, good))
    assert {(r.source_path, r.city) for r in rides.select("source_path", "city").distinct().collect()} >= {
        ("a/San_Francisco.csv", "San Francisco"), ("a/Fort Worth.csv", "Fort Worth"), ("b/Boston.csv", "Boston")}
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/quarantine").collect())) == sorted(bad)
    assert {r.partition(":")[0] for *_, r in bad} == {"header", "fields", "type", "key", "rating"}


def test_one_file_is_numbered_by_many_tasks(spark, folder):
    root, files = folder
    whole = sorted(map(repr, scan_csv_lines(spark, root).collect()))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "4096")
        assert spark.read.text(f"{root}/b/Boston.csv").rdd.getNumPartitions() > 4
        lines = scan_csv_lines(spark, root)
        assert sorted(map(repr, lines.collect())) == whole
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    numbers = {r.source_path: (r.n, r.least, r.most) for r in lines.groupBy("source_path").agg(
        F.count_distinct("line_no").alias("n"), F.min("line_no").alias("least"), F.max("line_no").alias("most")).collect()}
    assert numbers == {name: (len(lines), 1, len(lines)) for name, lines in files.items()}


def test_fields_equal_the_csv_module(spark):
    rng = random.Random(9)
    lines = ["".join(rng.choice(['"', '"', ",", ",", "a", " ", "é"]) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    lines += ['"' + 'x""y,' * 20_000 + '"', "," * 5000]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_fields(F.col("line")).alias("fields"))
    for r in got.collect():
        assert r.fields == next(csv.reader([r.line])), r.line[:50]


def test_missing_header_column_is_named(spark, tmp_path):
    (tmp_path / "Boston.csv").write_text(",".join(NAMES[1:]) + "\n")
    with pytest.raises(ValueError, match="Boston.csv lacks ride_id"):
        ingest.parse_city_folder(spark, str(tmp_path))


def test_daily_counts(spark, folder):
    root, files = folder
    want = {}
    for name, lines in files.items():
        header = lines[0].split(",")
        for no, line in enumerate(lines[1:], 2):
            fields = next(csv.reader([line]), [])
            _, bad = plain_version(name, [lines[0], line])
            at = fields[header.index("pickup_at")] if len(fields) == len(header) else "NA"
            if (not bad or bad[0][2] in ("key", "rating")) and at not in ("NA", "pickup_at") and line.strip():
                key = (name[2:-4].replace("_", " "), dt.date.fromisoformat(at[:10]))
                want[key] = want.get(key, 0) + 1
    got = {(r.city, r.date): r.n_rides for r in ingest.city_folder_daily_counts(spark, root).collect()}
    assert got == want
