"""Read raw export CSV files and the dictionary CSV into the line-table layout.

Each export file carries its own header, and files come in several column
orders, so one multi-file CSV scan (which aligns columns by position) would
silently swap values.  Quoted fields may hold line breaks, so a file is read
whole by one task, its values are picked by its own header's names, and its
records are numbered as they are read; files spread over the tasks and no
shuffle is needed.  Large files are cut at line ends, and a short row per piece
tells whether such an end lies within quotes.
"""

from __future__ import annotations

import csv
import io
import os
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.config import HEADER_TO_COLUMN
from sesong.session import run_folder
from sesong.sources.tables import ExportTables

ROWS_PER_BATCH = 10_000


def _base_name(path_col) -> F.Column:
    return F.element_at(F.split(path_col, "/"), -1)


def _rows(file_name: str, text: str, header: list[str], columns, first_no: int):
    """The records of ``text``, numbered from ``first_no``, as file name, number and the values of ``columns``."""
    places = [header.index(h) if h in header else len(header) for h in columns]
    for line_no, record in enumerate(filter(None, csv.reader(io.StringIO(text, newline=""))), first_no):
        yield file_name, line_no, *(record[i] or None if i < min(len(record), len(header)) else None for i in places)


def _record_batches(rows, columns: dict[str, str]):
    names = ["file_name", "line_no", *columns.values()]
    types = [pa.string(), pa.int64(), *[pa.string()] * len(columns)]
    for part in batched(rows, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def read_records(spark: SparkSession, paths, columns: dict[str, str], whole_file_bytes: int = 64 << 20,
                 piece_chars: int = 8 << 20) -> DataFrame:
    """``file_name``, ``line_no`` and the chosen columns of every data record of comma CSV files.

    ``columns`` maps header names to column names.  A column that a file lacks
    and an empty field are null; other columns are left out.  ``line_no`` counts
    records, the header being 1; a byte-order mark and blank lines don't count.
    Files of more than ``whole_file_bytes`` are cut into pieces of about
    ``piece_chars`` characters, which are read by many tasks."""
    schema = ", ".join(["file_name string", "line_no bigint", *(f"`{name}` string" for name in columns.values())])

    def parse(batches):
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for name, text in zip(*batch.columns):
                text = text.as_py().removeprefix("\ufeff")
                header = next(filter(None, csv.reader(io.StringIO(text, newline=""))), [])
                yield from _record_batches(islice(_rows(name.as_py(), text, header, columns, 1), 1, None), columns)

    size = F.col("_metadata.file_size")
    texts = spark.read.text(paths, wholetext=True).where(size <= whole_file_bytes)
    records = texts.select("_metadata.file_name", "value").mapInArrow(parse, schema)
    lines = spark.read.text(paths, lineSep="\n").where(size > whole_file_bytes)
    if lines.isEmpty():
        return records
    return records.unionByName(_records_of_pieces(_cut(lines, piece_chars), columns, schema))


def _cut(lines: DataFrame, piece_chars: int) -> DataFrame:
    """The lines of large files joined to pieces, each with its place in the file, stored in a folder of this run.

    Where Spark splits a file can change from scan to scan, so both later
    steps read the stored pieces."""
    keys = ["path", "file_name", "block"]

    def cut(batches):
        place, number, held, size = None, 0, [], 0

        def piece():
            return pa.RecordBatch.from_pylist([{**dict(zip(keys, place)), "piece": number, "text": "\n".join([*held, ""])}])

        for batch in batches:
            for *at, line in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (at != place or size >= piece_chars):
                    yield piece()
                    number, held, size = number + 1, [], 0
                place = at
                held.append(line)
                size += len(line) + 1
        if held:
            yield piece()

    source = lines.select(F.col("_metadata.file_path").alias("path"), "_metadata.file_name",
                          F.col("_metadata.file_block_start").alias("block"), "value")
    folder = f"{run_folder(lines.sparkSession, 'csv_pieces')}/pieces"
    source.mapInArrow(cut, "path string, file_name string, block bigint, piece bigint, text string").write.parquet(folder)
    return lines.sparkSession.read.parquet(folder)


def _outcome(text: str, quoted: bool) -> tuple[int, bool, str]:
    """How many records begin in ``text``, whether it ends within quotes, and the rest of a record from before it.

    ``quoted`` says whether the text begins within quotes.  A last line of its
    own tells the end: within quotes it becomes part of the record before it."""
    mark = "end of piece"
    lines = io.StringIO('"' * quoted + text + mark, newline="").readlines()
    reader = csv.reader(lines)
    rest = ""
    if quoted:
        last = next(reader)
        rest = "".join(lines[:reader.line_num])[1:].removesuffix(mark)
        if reader.line_num == len(lines):
            return 0, True, rest
    begun = 0
    for last in filter(None, reader):
        begun += 1
    open_end = last != [mark]
    return begun - (not open_end), open_end, rest


def _records_of_pieces(pieces: DataFrame, columns: dict[str, str], schema: str) -> DataFrame:
    """The records that begin in each piece.

    Whether a piece begins within quotes depends on all before it.  So each is
    examined for both cases, and one short row per piece and file settles which
    holds, the number of its first record, and how its last record goes on."""
    def examine(batches):
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for row in batch.to_pylist():
                text = row.pop("text")
                header = next(filter(None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))), [])
                (plain, plain_open, _), (quoted, quoted_open, rest) = _outcome(text, False), _outcome(text, True)
                yield pa.RecordBatch.from_pylist([row | {
                    "header": header if row["block"] == 0 else [], "plain": plain, "plain_open": plain_open,
                    "quoted": quoted, "quoted_open": quoted_open, "rest": rest}], examined)

    def settle(table):
        rows = sorted(table.to_pylist(), key=lambda row: (row["block"], row["piece"]))
        header = next((row["header"] for row in rows if row["header"]), [])
        inside, first_no = False, 1
        for row in rows:
            case = "quoted" if inside else "plain"
            row |= {"header": header, "first_no": first_no, "skipped": len(row["rest"]) if inside else 0, "begun": row[case]}
            inside = row["open"] = row[f"{case}_open"]
            first_no += row["begun"]
        following = ""
        for row in reversed(rows):
            row["following"] = following if row["open"] and row["begun"] else ""
            following = row["rest"] + (following if row["open"] and not row["begun"] else "")
        return pa.Table.from_pylist(rows, settled)

    def parse(batches):
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"][row["skipped"]:] + row["following"] if row["begun"] else ""
                if row["first_no"] == 1:
                    text = text.removeprefix("\ufeff")
                rows = _rows(row["file_name"], text, row["header"], columns, row["first_no"])
                yield from _record_batches(islice(rows, int(row["first_no"] == 1), None), columns)

    place = [("path", pa.string()), ("block", pa.int64()), ("piece", pa.int64()), ("header", pa.list_(pa.string()))]
    examined = pa.schema([*place, ("plain", pa.int64()), ("plain_open", pa.bool_()), ("quoted", pa.int64()),
                          ("quoted_open", pa.bool_()), ("rest", pa.string())])
    settled = pa.schema([*place, ("first_no", pa.int64()), ("skipped", pa.int64()), ("begun", pa.int64()),
                         ("following", pa.string())])
    keys = "path string, block bigint, piece bigint, header array<string>"
    states = (pieces.drop("file_name")
              .mapInArrow(examine, f"{keys}, plain bigint, plain_open boolean, quoted bigint, quoted_open boolean, rest string")
              .groupBy("path").applyInArrow(settle, f"{keys}, first_no bigint, skipped bigint, begun bigint, following string"))
    return pieces.join(states, ["path", "block", "piece"]).mapInArrow(parse, schema)


def file_headers(spark: SparkSession, paths) -> DataFrame:
    """One row per file: ``_path``, ``file_name`` and its first line ``header_line``."""
    text = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"), F.monotonically_increasing_id().alias("_rid"))
    first = text.where(F.col("_block") == 0).groupBy("_path").agg(
        F.min_by("value", "_rid").alias("header_line"), F.max("_mtime").alias("_mtime"))
    return first.select("_path", _base_name(F.col("_path")).alias("file_name"),
                        F.regexp_replace("header_line", "^\ufeff", "").alias("header_line"), "_mtime")


def header_names(header: str) -> F.Column:
    """The column names of a header line, with or without quotes around them."""
    return F.transform(F.split(header, ","), lambda name: F.regexp_replace(F.trim(name), '^"|"$', ""))


def read_export_lines(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """The lines of export CSV files, each aligned by its own header, and the
    headers.  Columns may be quoted, in any order, and more than the six; one
    that a file lacks is null.  Returns (lines, headers); lines have the line-table columns."""
    lines = read_records(spark, paths, HEADER_TO_COLUMN).withColumnRenamed("file_name", "export_file")
    return lines, file_headers(spark, paths)


def manifest_from_headers(headers: DataFrame) -> DataFrame:
    """The manifest of export files named ``Data_YYYY-MM_b<batch>_r<revision>.csv``:
    batch, revision and the month covered come from the name, the export time
    from the file's modification time."""
    name = F.col("file_name")
    period = F.to_date(F.concat(F.regexp_extract(name, r"_(\d{4}-\d{2})_", 1), F.lit("-01")))
    return headers.select(
        "file_name",
        F.regexp_extract(name, r"_(b[0-9A-Za-z]+)_", 1).alias("batch"),
        F.regexp_extract(name, r"_r(\d+)\.csv$", 1).try_cast("int").alias("revision"),
        period.alias("period_start"), F.last_day(period).alias("period_end"),
        F.array_join(header_names("header_line"), ",").alias("header_line"), F.col("_mtime").cast("timestamp_ntz").alias("exported_at"))


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The dictionary CSV (``ID, NO, EN, CZ`` by header name) with ``row_no`` in file order."""
    rows = read_records(spark, path, {"ID": "id", "NO": "name_no", "EN": "name_en", "CZ": "name_cz"})
    return rows.select((F.col("line_no") - 1).alias("row_no"), "id", "name_no", "name_en", "name_cz")


def read_export_folder(spark: SparkSession, folder: str, pattern: str = "Data*.csv",
                       dictionary: str = "dictionary.csv") -> ExportTables:
    """Export CSV files matching ``pattern`` and the dictionary CSV of ``folder``,
    in the layout every job reads.  An empty match raises, as Spark does."""
    lines, headers = read_export_lines(spark, os.path.join(folder, pattern))
    return ExportTables(lines=lines, files=manifest_from_headers(headers),
                        dictionary=read_dictionary_csv(spark, os.path.join(folder, dictionary)))


def union_exports(frames) -> DataFrame:
    """Union export frames by column name, keeping repeats; a column missing
    from a frame is null there."""
    frames = list(frames)
    if not frames:
        raise ValueError("no export frames to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
