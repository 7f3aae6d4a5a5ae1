"""Trip CSV files landed as text lines: headers, header resolution and field scanning.

Every function works on the ``trip_csv_lines`` layout (source_path, member_name,
line_no, line). Per-file facts (header, resolved columns) live in a small file
table with one row per file; data lines are matched to it with a size-checked
broadcast join, so the (large) line table is never shuffled to read a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.csv_text import split_fields, strip_bom, strip_line_end
from velocast.operators.joins import join_checked, spread_for_cpu
from velocast.sources.archives import all_trip_members, is_csv_file, select_zip_member
from velocast.sources.compressed_files import list_files, read_gzip_lines

FILE_KEY = ["source_path", "member_name"]

# Header aliases in priority order, compared ignoring case with no trimming.
START_TIME_ALIASES = ["started_at", "starttime", "Start Time"]
END_TIME_ALIASES = ["ended_at", "stoptime", "Stop Time"]
START_ID_ALIASES = ["start_station_id", "start station id"]
END_ID_ALIASES = ["end_station_id", "end station id"]
START_NAME_ALIASES = ["start_station_name", "start station name"]
DURATION_ALIASES = ["tripduration"]

ROLES = {
    "start": START_TIME_ALIASES,
    "end": END_TIME_ALIASES,
    "start_id": START_ID_ALIASES,
    "end_id": END_ID_ALIASES,
    "start_name": START_NAME_ALIASES,
    "duration": DURATION_ALIASES,
}


def read_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of ``.csv`` and ``.csv.gz`` files on disk, numbered from 1 in each file.

    ``path`` is a file, a folder, a pattern or a list of files. A large plain file is read in blocks by
    many tasks; a line's number is its place in the block after the lines of earlier
    blocks. Store the result as a landed table if several jobs read it.
    """
    block = ["source_path", "block"]
    rows = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy(*block).agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return join_checked(rows, blocks, block).select(
        "source_path",
        F.lit(None).cast("string").alias("member_name"),
        (F.col("row") - F.col("first_row") + F.col("lines_before") + 1).alias("line_no"),
        "line",
    )


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all trip files in a folder: gzipped if the name ends in ``.gz`` (in any case), else plain CSV.

    Plain files are read in blocks by many tasks, gzipped ones by one task each.
    """
    files = list_files(spark, folder)
    zipped = F.lower("path").endswith(".gz")
    plain = [r["path"] for r in files.filter(~zipped).select("path").collect()]
    lines = read_gzip_lines(files.filter(zipped))
    return lines.unionByName(read_csv_lines(spark, plain)) if plain else lines


def file_match(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the file key; member_name is null for plain files."""
    return (left["source_path"] == right["source_path"]) & left["member_name"].eqNullSafe(right["member_name"])


def read_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields (line 1, cleaned and unquoted).

    The header is split once per file and kept behind a small aggregation, so
    checks on the resolved columns do not copy the split into the line scan.
    """
    header = split_fields(strip_bom(strip_line_end(F.col("line"))))
    first_lines = lines.filter(F.col("line_no") == 1).select(*FILE_KEY, header.alias("header"))
    return first_lines.groupBy(*FILE_KEY).agg(F.first("header").alias("header"))


def header_position(lower_header: Column, alias: str) -> Column:
    """1-based position of the last header name equal to ``alias`` ignoring case, or null."""
    pos = F.array_position(F.reverse(lower_header), F.lit(alias.lower()))
    return F.when(pos > 0, (F.size(lower_header) + 1 - pos).cast("int"))


def resolve_headers(headers: DataFrame) -> DataFrame:
    """Map each file's header to its start, end, station and duration columns.

    For each role the first alias present wins; if header names differ only in
    case, the later one is used. Adds ``<role>_pos`` (1-based field position),
    ``<role>_col`` (the header name as written), ``start_alias`` (the start-time
    alias found, as written in the alias list) and ``error``
    (``missing_time_columns`` when the start or end time column is missing).
    """
    lower_header = F.transform(F.col("header"), lambda h: F.lower(h))
    out = headers
    for role, aliases in ROLES.items():
        out = out.withColumn(f"{role}_pos", F.coalesce(*[header_position(lower_header, a) for a in aliases]))
    start_alias = F.coalesce(
        *[F.when(header_position(lower_header, a).isNotNull(), F.lit(a)) for a in START_TIME_ALIASES]
    )
    out = out.withColumn("start_alias", start_alias)
    for role in ROLES:
        out = out.withColumn(f"{role}_col", F.element_at("header", F.col(f"{role}_pos")))
    return out.withColumn(
        "error",
        F.when(F.col("start_pos").isNull() | F.col("end_pos").isNull(), F.lit("missing_time_columns")),
    )


def header_report(resolved: DataFrame) -> DataFrame:
    """The resolved columns of every file, as reported to users."""
    return resolved.select(
        *FILE_KEY,
        "start_col",
        "end_col",
        F.col("start_id_col"),
        F.col("end_id_col"),
        F.col("start_name_col"),
        F.col("duration_col"),
        "error",
    )


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of the files in ``files`` that pass the CSV rules.

    Empty lines are skipped and a line whose field count differs from its
    header's is dropped. Lines of other files are dropped before they are split.
    Returns the file key, line_no, ``fields`` (array of values) and every column
    of ``files``.
    """
    keys = files.select(*[F.col(c).alias(f"k_{c}") for c in FILE_KEY])
    wanted = (F.col("source_path") == F.col("k_source_path")) & F.col("member_name").eqNullSafe(F.col("k_member_name"))
    cleaned = (
        join_checked(spread_for_cpu(lines.filter(F.col("line_no") > 1)), keys, wanted, "left_semi")
        .select(*FILE_KEY, "line_no", strip_line_end(F.col("line")).alias("line"))
        .filter(F.col("line") != "")
        .select(*FILE_KEY, "line_no", split_fields(F.col("line")).alias("fields"))
    )
    file_cols = files.select(*[F.col(c).alias(f"f_{c}") if c in FILE_KEY else F.col(c) for c in files.columns])
    cond = (F.col("source_path") == F.col("f_source_path")) & F.col("member_name").eqNullSafe(
        F.col("f_member_name")
    )
    joined = join_checked(cleaned, file_cols, cond, "inner")
    return joined.drop("f_source_path", "f_member_name").filter(F.size("fields") == F.size("header"))


def _map_entries(header: Column) -> Column:
    """Header positions kept as map keys: non-null names, the last of exact repeats."""
    n = F.size(header)
    indexed = F.transform(header, lambda h, i: F.struct(h.alias("name"), (i + 1).alias("pos")))
    return F.filter(
        indexed,
        lambda e: e["name"].isNotNull()
        & ((n + 1 - F.array_position(F.reverse(header), e["name"])).cast("int") == e["pos"]),
    )


def fields_map(entries: Column, fields: Column) -> Column:
    return F.map_from_arrays(
        F.transform(entries, lambda e: e["name"]),
        F.transform(entries, lambda e: F.try_element_at(fields, e["pos"])),
    )


def scan_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per kept data line of ``files``: key, line_no and the header-name -> value map."""
    with_entries = files.withColumn("entries", _map_entries(F.col("header")))
    scanned = data_lines(lines, with_entries)
    return scanned.select(*FILE_KEY, "line_no", fields_map(F.col("entries"), F.col("fields")).alias("fields"))


def plain_files(lines: DataFrame, suffix: str) -> DataFrame:
    """Headers of files landed outside archives whose path ends with ``suffix`` (case ignored)."""
    return read_headers(lines).filter(
        F.col("member_name").isNull() & F.lower(F.col("source_path")).endswith(suffix.lower())
    )


def chosen_archive_files(lines: DataFrame, members: DataFrame, all_members: bool = False) -> DataFrame:
    """Headers of the one chosen CSV member of each archive, or of all its trip files."""
    chosen = all_trip_members(members) if all_members else select_zip_member(members)
    chosen = chosen.filter(F.col("member_name").isNotNull())
    chosen = chosen.select(F.col("archive_path").alias("source_path"), "member_name")
    return read_headers(lines).join(chosen, FILE_KEY, "left_semi")


def landed_files(lines: DataFrame, members: DataFrame, all_members: bool = False) -> DataFrame:
    """Headers of all landed files: plain files and the chosen member (or all trip files) of each archive."""
    plain = read_headers(lines).filter(F.col("member_name").isNull())
    return plain.unionByName(chosen_archive_files(lines, members, all_members))


def full_month_files(lines: DataFrame) -> DataFrame:
    """Headers of all plain files and of every CSV file of each archive."""
    return read_headers(lines).filter(F.col("member_name").isNull() | is_csv_file(F.col("member_name")))


def scan_csv(lines: DataFrame) -> DataFrame:
    """Plain ``.csv`` files (outside archives) as header-named fields."""
    return scan_files(lines, plain_files(lines, ".csv")).drop("member_name")


def scan_csv_gzip(lines: DataFrame) -> DataFrame:
    """Plain ``.csv.gz`` files as header-named fields."""
    return scan_files(lines, plain_files(lines, ".csv.gz")).drop("member_name")


def scan_zip_csv(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The chosen CSV member of every archive as header-named fields."""
    return scan_files(lines, chosen_archive_files(lines, members))
