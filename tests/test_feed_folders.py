"""Feed folders with differing headers, read back by column name."""

from __future__ import annotations

import io
import zipfile

import pytest

from transitlake.sources.feed_folders import extract_folders, folder_schedule, read_member

MEMBERS = ["stop_times.txt", "trips.txt", "routes.txt", "stops.txt"]


def archive(**members: bytes) -> bytearray:
    stored = io.BytesIO()
    with zipfile.ZipFile(stored, "w") as out:
        for name, content in members.items():
            out.writestr(f"{name}.txt", content)
    return bytearray(stored.getvalue())


@pytest.fixture()
def extracted(spark, scratch):
    # Feeds made up for the test: a byte-order mark, CR before line ends, quotes, other column orders, missing files.
    full = archive(
        stop_times="﻿trip_id,stop_id,stop_sequence,departure_time\r\nt1,\"s,1\",1,08:00:00\r\n\r\nt1,s2,2, 8:05\r\nt1,s2,2, 8:05\r\n,s9,3\r\n".encode(),
        trips=b"service_id,route_id,trip_id\nold,r0,t1\nwk,r1,t1\n",
        routes='route_long_name,route_id,route_short_name\n"The ""A"", fast",r1,A\n'.encode(),
        stops='stop_id,stop_name\n"s,1","Café, north"\ns2,\n'.encode())
    bare = archive(stop_times=b"departure_time,trip_id\n25:00:00,t1\n")
    rows = [("landing/gtfs/BART/2026/03/28/a.zip", full), ("up:load=1/b.zip", bare),
            ("gtfs/VTA/c.zip", archive(trips=b"trip_id\nt1\n")), ("gtfs/VTA/d.zip", bytearray(b"<html>503</html>")),
            ("gtfs/VTA/e.zip", archive(stop_times=b"")), ("gtfs/VTA/f.zip", None)]
    extract_folders(spark.createDataFrame(rows, "archive_path string, content binary"), f"{scratch}/feeds", MEMBERS)
    return f"{scratch}/feeds"


def test_schedule_joins_each_folder_by_name(spark, extracted):
    got = sorted((tuple(r) for r in folder_schedule(spark, extracted).collect()), key=str)
    a, b = ("landing/gtfs/BART/2026/03/28/a.zip", "BART"), ("up:load=1/b.zip", "UNKNOWN")
    route = ("wk", "r1", "A", 'The "A", fast')
    assert got == sorted([
        (*a, "t1", "1", "08:00:00", "s,1", "Café, north", *route),
        (*a, "t1", "2", " 8:05", "s2", "", *route), (*a, "t1", "2", " 8:05", "s2", "", *route),
        (*a, "", "3", None, "s9", None, None, None, None, None),
        (*b, "t1", None, "25:00:00", None, None, None, None, None, None)], key=str)


def test_order_of_lines_survives_splitting(spark, scratch):
    lines = b"".join(b"k%d,%d\n" % (i % 50, i) for i in range(20_000))
    data = spark.createDataFrame([("a", archive(stops=b"stop_id,stop_name\n" + lines))], "archive_path string, content binary")
    extract_folders(data, f"{scratch}/feeds", MEMBERS)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
    try:
        rows = read_member(spark, f"{scratch}/feeds", "stops.txt", ["stop_name"])
        assert rows.rdd.getNumPartitions() > 3
        assert [int(r.stop_name) for r in rows.orderBy("place").collect()] == list(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
