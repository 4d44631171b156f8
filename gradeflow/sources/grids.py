"""Grids: spreadsheet sheets as rows of cell texts.

Grid shape: ``source_id, source_seq, title, row_num, cells``.  ``row_num``
counts from 1, blank rows are present and a blank cell is ''.  Grids are
stored as Parquet; sheets exported as comma-separated text are read with
:func:`read_sheet_exports`, which keeps every row position.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.functions import csv_line
from gradeflow.schemas import GRID
from gradeflow.session import materialize

GRID_COLUMNS = [f.name for f in GRID.fields]

# The file parser runs in Python workers; ship this module's functions by
# value so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_grid(spark: SparkSession, path: str) -> DataFrame:
    """A grid table stored as Parquet, in the grid column order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GRID.fields])


# Sheet files are spread over so many folders, which are listed in parallel.
EXPORT_FOLDERS = 256


def write_sheet_exports(grids: DataFrame, out_dir: str) -> None:
    """Write every sheet as one comma-separated file, plus a listing of sheets.

    Files land in ``<out_dir>/files/<folder>/sheet=<id>.txt``, one file per
    sheet with one line per row in row order, cells quoted wherever they hold
    a comma, quote or line break.  ``<out_dir>/listing`` holds each sheet's
    source_seq and title.  All rows of a sheet go to one task, which writes
    them in order.  Tasks write the files themselves: most sheets are short,
    and a Spark writer sets up a folder, a checksum file and permissions for each.
    """
    grids.select("source_id", "source_seq", "title").distinct().write.mode("errorifexists").parquet(
        f"{out_dir}/listing"
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(f"{out_dir}/files")
        lines = (line for batch in batches for line in batch.itertuples(index=False, name=None))
        for path, sheet in itertools.groupby(lines, key=lambda line: line[0]):
            files.create_dir(f"{root}/{path.split('/')[0]}", recursive=True)
            with files.open_output_stream(f"{root}/{path}", buffer_size=2**16) as out:
                for _, line in sheet:
                    out.write(f"{line}\n".encode())
            yield pd.DataFrame({"path": [path]})

    folder = F.pmod(F.xxhash64("source_id"), F.lit(EXPORT_FOLDERS)).cast("string")
    path = F.concat(folder, F.lit("/sheet="), F.url_encode("source_id"), F.lit(".txt"))
    lines = grids.select(path.alias("path"), "row_num", csv_line("cells").alias("line"))
    lines.repartition("path").sortWithinPartitions("path", "row_num").drop("row_num").mapInPandas(write, "path string").count()


ROWS_PER_PART = 5000
_PARSED = "source_id string, row_num bigint, cells array<string>"


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, list[str]]]:
    # Each file is parsed whole with Python's csv module: Spark's CSV reader
    # drops blank lines and reads blank cells as NULL, which would shift rows.
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for source_id, content in zip(batch["source_id"], batch["content"]):
            records = csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="utf-8", newline=""))
            for row, cells in enumerate(records, 1):
                yield source_id, row, cells or [""]


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # A part may hold many files: most sheets are short, and each part has a cost of its own.
    records = _records(batches)
    while part := list(itertools.islice(records, ROWS_PER_PART)):
        yield pd.DataFrame(part, columns=["source_id", "row_num", "cells"])


# A cell behind its comma: quoted, with doubled quotes inside, or up to the next comma.
_CELL = r'(?s),(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


# Files up to this size are read whole: Spark's line reader sets up far more for a file than a short sheet has lines.
SHORT_FILE = 2**20
TASKS_PER_CORE = 32
_COUNTED = "file string, block bigint, line bigint, evens bigint, odd int, quotes int, value string"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every ``.csv`` file in order; long files are cut into blocks."""
    file, csv_files = F.col("_metadata.file_name").alias("file"), "*.csv"
    long = spark.read.option("lineSep", "\n").option("pathGlobFilter", csv_files).text(folder).filter(F.col("_metadata.file_size") > SHORT_FILE)
    short = spark.read.format("binaryFile").option("pathGlobFilter", csv_files).load(folder).filter((F.col("length") <= SHORT_FILE) & (F.col("length") > 0))
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff|\n\\z", "")
    return long.select(file, F.col("_metadata.file_block_start").alias("block"), "value").unionByName(
        short.select(file, F.lit(0).cast("bigint").alias("block"), F.explode(F.split(text, "\n")).alias("value"))
    )


def _count_quotes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each block, and count those before that end after an even number of quotes."""
    last, line, evens, odd = None, 0, 0, 0
    for batch in batches:
        counted = []
        for file, block, quotes in zip(batch["file"], batch["block"], batch["quotes"]):
            if (file, block) != last:
                last, line, evens, odd = (file, block), 0, 0, 0
            odd = (odd + quotes) % 2
            counted.append((line, evens, odd))
            line, evens = line + 1, evens + 1 - odd
        yield batch.assign(**dict(zip(("line", "evens", "odd"), zip(*counted)))) if counted else batch.assign(line=0, evens=0, odd=0)


def _csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every ``.csv`` file in a folder: source_id, row_num, text without the final line break.

    Spark cuts large files into blocks and reads them line by line.  A line break belongs to a cell if an odd
    number of quotes stands before it in the file.  So each block counts its quotes, and the records it would end
    for either state at its start; one short row per block then tells every block how it really starts.  Only
    records of several lines have to be gathered.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    # Spark takes a few dozen short files per task, too few to be worth one
    lines = _lines(spark, folder).withColumn("quotes", quotes).coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    lines = materialize(lines.mapInPandas(_count_quotes, _COUNTED))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        lines.groupBy("file", "block")
        .agg(F.sum("quotes").alias("quotes"), F.count(F.when(F.col("odd") == 0, 1)).alias("_even"), F.count(F.when(F.col("odd") == 1, 1)).alias("_odd"))
        .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
        .withColumn("ends", F.when(F.col("inside") == 0, F.col("_even")).otherwise(F.col("_odd")))
        .select("file", "block", "inside", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("before"))
    )
    # files start outside of cells; later blocks are few, as each is a large part of a file
    lines = lines.join(F.broadcast(starts.filter("block > 0")), ["file", "block"], "left").fillna(0, ["inside", "before"])
    ended = F.when(F.col("inside") == 0, F.col("evens")).otherwise(F.col("line") - F.col("evens"))
    numbered = lines.withColumn("row_num", F.col("before") + ended + 1)
    whole = (F.col("odd") == F.col("inside")) & (F.col("quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    gathered = numbered.filter(~whole).groupBy("file", "row_num").agg(F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("text"))
    records = numbered.filter(whole).select("file", "row_num", F.col("value").alias("text")).unionByName(gathered)
    name = F.url_decode(F.replace(F.regexp_extract("file", r"^(.*)[.]csv$", 1), F.lit("+"), F.lit("%2B")))
    return records.select(name.alias("source_id"), "row_num", F.regexp_replace("text", r"\r\z", "").alias("text"))


def _csv_cells(text: Column) -> Column:
    """The cells of a record; quotes around a whole cell go, and doubled ones inside become single."""
    found = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CELL), F.lit(0)), lambda c: F.substring(c, 2, 2**31 - 1))
    inner = lambda c: F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    quoted = F.transform(found, lambda c: F.when(c.startswith('"') & c.endswith('"') & (F.length(c) > 1), inner(c)).otherwise(c))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def read_csv_folder(spark: SparkSession, folder: str, listing: DataFrame | None = None) -> DataFrame:
    """Read a folder of ordinary exported ``.csv`` files of any size into the grid shape, one sheet per file.

    A file's name without its ending is the sheet's source_id.  ``listing`` (source_id, kind, source_seq,
    exercise_num) says which files to load, what they hold and in which order; its columns kind and exercise_num
    are added to the grid, and titles are empty.  Without it, every file is loaded in the order of the names, which
    also serve as titles.  Blank lines and blank cells are kept as ''; a byte order mark at a file's start goes.
    """
    rows = _csv_records(spark, folder).select("source_id", "row_num", _csv_cells(F.col("text")).alias("cells"))
    if listing is not None:
        listed = listing.select("source_id", "kind", F.col("source_seq").cast("bigint").alias("source_seq"), F.lit("").alias("title"), F.col("exercise_num").cast("bigint").alias("exercise_num"))
        return rows.join(listed, "source_id").select(*GRID_COLUMNS, "kind", "exercise_num")
    order = F.row_number().over(Window.orderBy("source_id")).cast("bigint")  # one short row per file
    sheets = rows.select("source_id").distinct().select("source_id", order.alias("source_seq"), F.col("source_id").alias("title"))
    return rows.join(sheets, "source_id").select(*GRID_COLUMNS)


def read_sheet_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the sheet files written by :func:`write_sheet_exports` back into the grid shape.

    Files are read in parallel, each file whole in one task.  Row numbers
    follow the file order, blank lines and blank cells are kept as ''.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.txt")
        .load(f"{export_dir}/files")
    )
    source_id = F.url_decode(F.regexp_extract("path", r"/sheet=([^/]*)[.]txt$", 1))
    parsed = files.select(source_id.alias("source_id"), "content").mapInPandas(_parse_files, _PARSED)
    listing = spark.read.parquet(f"{export_dir}/listing")
    return parsed.join(listing, "source_id").select(*GRID_COLUMNS)


# Reference SQL (DuckDB): reading the exports back gives exactly the grids written.
SHEET_EXPORTS_ROUND_TRIP_SQL = """
SELECT source_id, source_seq, title, row_num, cells FROM calendar_rows
UNION ALL SELECT source_id, source_seq, title, row_num, cells FROM roster_rows
UNION ALL SELECT source_id, source_seq, title, row_num, cells FROM form_rows
UNION ALL SELECT source_id, source_seq, title, row_num, cells FROM grading_rows
"""
