"""Folders of extracted feed CSV files whose headers differ.

Each archive is extracted into a folder of its own, member by member: one file
with the header line, one with all data lines in their order.  Knowing the
header from the folder's name, Spark can split large members anywhere and read
every line on its own, and columns are found by name, whatever their order.

Lines are decoded as UTF-8; a byte-order mark and carriage returns before line
ends are dropped, and so are blank lines.  Values stay text.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.text import agency_from_path
from transitlake.operators.merge import latest_per_key
from transitlake.session import ship_package
from transitlake.sources.archives import _open_zip

#: Characters of a member that are handed on at once.
CHUNK_CHARACTERS = 4_000_000
HEADER, LINES = "header", "lines"

_FOLDERS = "value string, archive_path string, member string, part string"


def _member_lines(batches: Iterator[pd.DataFrame], members: Sequence[str]) -> Iterator[pd.DataFrame]:
    """The wanted members in chunks of whole lines: (archive, member, part, number of the chunk, text)."""
    def chunk(path, member, part, number, lines):
        return pd.DataFrame([(path, member, part, number, "\n".join(lines))],
                            columns=["archive_path", "member", "part", "number", "value"])

    for batch in batches:
        for path, content in zip(batch["archive_path"], batch["content"]):
            archive = _open_zip(content)
            if archive is None:
                continue
            for member in sorted(set(archive.namelist()) & set(members)):
                with archive.open(member) as raw:
                    text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="\n")
                    lines, size, number = [], 0, 0
                    rows = (line for line in (raw_line.rstrip("\n").rstrip("\r") for raw_line in text) if line)
                    header = next(rows, None)
                    if header is None:
                        continue
                    yield chunk(path, member, HEADER, 0, [header])
                    for line in rows:
                        lines.append(line)
                        size += len(line)
                        if size >= CHUNK_CHARACTERS:
                            yield chunk(path, member, LINES, number, lines)
                            lines, size, number = [], 0, number + 1
                    if lines:
                        yield chunk(path, member, LINES, number, lines)


def extract_folders(archives: DataFrame, out: str, members: Sequence[str]) -> None:
    """Extract the wanted members of every archive that opens into ``out``, one folder per archive."""
    ship_package(archives.sparkSession)
    wanted = list(members)
    chunks = archives.select("archive_path", "content").mapInPandas(
        lambda batches: _member_lines(batches, wanted),
        "archive_path string, member string, part string, number int, value string")
    # The writer puts an archive's rows into its folder in the order they have here.
    (chunks.sortWithinPartitions("archive_path", "member", "part", "number").drop("number")
     .write.partitionBy("archive_path", "member", "part").option("lineSep", "\n").text(out))


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line: quoted ones may hold commas, and doubled quotes stand for one."""
    # With a comma before the first field too, every field is a match that isn't empty.
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'), 1)
    quoted = r'^"([^"]*+(?:""[^"]*+)*+)"(.*)$'
    unquote = lambda f: F.concat(F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, quoted, 2))
    return F.transform(fields, lambda f: F.when(f.rlike(quoted), unquote(f)).otherwise(f))


def read_member(spark: SparkSession, out: str, member: str, columns: Sequence[str]) -> DataFrame:
    """``(archive_path, place, *columns)`` of one member of all folders, by header name; what is missing is NULL.

    ``place`` orders the lines of a file, however it was split for reading.
    """
    files = spark.read.schema(_FOLDERS).option("lineSep", "\n").text(out).where(F.col("member") == member)
    headers = files.where(F.col("part") == HEADER).select("archive_path", csv_fields(F.col("value")).alias("header"))
    lines = files.where(F.col("part") == LINES).select(
        "archive_path", csv_fields(F.col("value")).alias("fields"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"))
    field = lambda name: F.get("fields", F.array_position("header", name).cast("int") - 1).alias(name)
    return lines.join(headers, "archive_path").select("archive_path", "place", *map(field, columns))


def folder_schedule(spark: SparkSession, out: str) -> DataFrame:
    """Every stop time of the extracted folders, with the names that the same folder has for its trip, route and stop.

    Nothing is dropped: an id that its file lacks gives NULL.  If a file repeats an id, its last line counts.
    """
    def named(member: str, key: str, *columns: str) -> DataFrame:
        rows = read_member(spark, out, member, [key, *columns]).where(F.col(key).isNotNull())
        return latest_per_key(rows, ["archive_path", key], ["place"]).drop("place")

    times = read_member(spark, out, "stop_times.txt", ["trip_id", "stop_sequence", "departure_time", "stop_id"])
    return (times.join(named("trips.txt", "trip_id", "route_id", "service_id"), ["archive_path", "trip_id"], "left")
            .join(named("routes.txt", "route_id", "route_short_name", "route_long_name"), ["archive_path", "route_id"], "left")
            .join(named("stops.txt", "stop_id", "stop_name"), ["archive_path", "stop_id"], "left")
            .select("archive_path", agency_from_path("archive_path").alias("agency"), "trip_id", "stop_sequence",
                    "departure_time", "stop_id", "stop_name", "service_id", "route_id", "route_short_name", "route_long_name"))
