"""Staging folders: choosing data files from a listing and loading the raw fact from them.

A staging listing has one row per file present in the staging folders (path, folder,
file_name, size_bytes, modified_at). Data files are chosen by name; markers such as
``_SUCCESS``, hidden checksum files and side copies (``.bak``, ``.csv.gz``, notes) are not
data. Every data file of every folder counts, not only the last one listed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxflow.schemas import CSV_LINES_SCHEMA, RAW_FACT_COLUMNS, RAW_FACT_NAMES, STAGING_FILES_SCHEMA
from rxflow.sinks import hadoop_path, stored
from rxflow.sources.csv_lines import accepted_rows, header_names, infer_types, parse_fact_lines, parse_lines

# Name suffixes of data files and the format each one selects; matching is case-sensitive.
DATA_FORMATS = {".csv": "csv", ".parquet": "parquet"}


def data_file_format(file_name: F.Column) -> F.Column:
    """'csv' or 'parquet' for a data file name, NULL for anything else."""
    hidden = file_name.startswith("_") | file_name.startswith(".")
    choice = None
    for suffix, kind in DATA_FORMATS.items():
        choice = F.when(file_name.endswith(suffix), F.lit(kind)) if choice is None else choice.when(
            file_name.endswith(suffix), F.lit(kind)
        )
    return F.when(~hidden, choice)


def choose_data_files(listing: DataFrame) -> DataFrame:
    """Data files of the listing with their format: path, folder, file_name, format, size."""
    return (
        listing.withColumn("format", data_file_format(F.col("file_name")))
        .where(F.col("format").isNotNull())
        .select("path", "folder", "file_name", "format", "size_bytes")
    )


def folders_without_data(listing: DataFrame) -> DataFrame:
    """Folders that hold files but no data file."""
    return (
        listing.groupBy("folder")
        .agg(F.count_if(data_file_format(F.col("file_name")).isNotNull()).alias("data_files"))
        .where(F.col("data_files") == 0)
        .select("folder")
    )


def require_data_in_every_folder(listing: DataFrame, shown: int = 20) -> None:
    """Raise ``ValueError`` when a staging folder holds files but none of them is data.

    Only a bounded sample of offending folder names is brought to the driver for the message.
    """
    empty = [row["folder"] for row in folders_without_data(listing).limit(shown).collect()]
    if empty:
        raise ValueError(f"staging folders without a data file: {', '.join(sorted(empty))}")


def load_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    columns: list[tuple[str, str]] | None = RAW_FACT_COLUMNS,
) -> DataFrame:
    """Read data files of one format into a DataFrame with the declared ``columns``.

    With ``columns=None``, CSV columns are those of the files' header, each with the narrowest type
    that fits all its values (``csv_lines.infer_types``); this takes one more pass over the files.

    Parquet is read with the schema in its files. CSV is read by lines: headers and blank lines
    are skipped, and lines that do not fit the columns are left out, as the quarantine reports
    them. A quoted field keeps its commas and an empty field is NULL. Any other format is an
    error that names it.
    """
    if file_format == "parquet":
        return spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    if file_format == "csv":
        text = spark.read.option("lineSep", "\n").text(paths)
        nowhere = [F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no")]
        lines = text.select(*nowhere, F.col("value").alias("line"))
        if columns is None:
            columns = inferred_columns(text, lines)
        names = [name for name, _ in columns]
        return accepted_rows(parse_lines(lines, columns), names).select(*names)
    raise ValueError(f"unsupported file format {file_format!r}; expected 'csv' or 'parquet'")


def inferred_columns(text: DataFrame, lines: DataFrame) -> list[tuple[str, str]]:
    """Names and types of the columns of CSV files, read as ``text`` and as ``lines``.

    The first line of a file names the columns. Raises ``ValueError`` if there is no line.
    """
    header = text.where("_metadata.file_block_start = 0").select(header_names(F.col("value"))).first()
    if header is None:
        raise ValueError("CSV files without a header line")
    found = infer_types(lines, header[0]).orderBy("position").collect()
    return [(row["column_name"], row["inferred_type"]) for row in found]


def parse_staged_lines(csv_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Parsed lines of the delivered CSV files that the listing names as data files."""
    csv_files = choose_data_files(listing).where(F.col("format") == "csv").select("file_name").distinct()
    return parse_fact_lines(csv_lines.join(csv_files, "file_name", "left_semi"))


def load_staging_fact(parquet_fact: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """The raw fact as the job loads it, with a ``source_format`` column.

    ``parquet_fact`` holds the rows of the Parquet deliveries. Of ``parsed_lines`` only accepted
    ones become rows (rejected ones are the quarantine's). The two parts are stacked by column name.
    """
    from_csv = accepted_rows(parsed_lines).select(*RAW_FACT_NAMES)
    return (
        parquet_fact.select(*RAW_FACT_NAMES)
        .withColumn("source_format", F.lit("parquet"))
        .unionByName(from_csv.withColumn("source_format", F.lit("csv")))
    )


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Staging listing of every file under ``root``: path, folder, file_name, size, time.

    Only file metadata is listed (on the driver, as Spark's own file index does); hidden files
    and markers are listed too, so ``choose_data_files`` and the folder check see them.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    files = fs.listFiles(base, True)
    while files.hasNext():
        status = files.next()
        full = status.getPath().toString()
        folder = full.rsplit("/", 1)[0]
        rows.append(
            (
                full,
                folder,
                status.getPath().getName(),
                int(status.getLen()),
                datetime.fromtimestamp(status.getModificationTime() / 1000, tz=timezone.utc),
            )
        )
    return spark.createDataFrame(rows, STAGING_FILES_SCHEMA)


def read_csv_lines(spark: SparkSession, paths: list[str], root: str) -> DataFrame:
    """Lines of the CSV files delivered under ``root`` as (file_name, line_no, line).

    ``file_name`` is the path below ``root``, so equal names in two delivery folders stay apart.
    Lines end at line feeds and are numbered from 1; a carriage return stays on its line for the
    parser to drop. Large files are read in splits: the lines are stored with their split, and
    each split's numbers start after the lines of the splits before it.
    """
    if not paths:
        return spark.createDataFrame([], CSV_LINES_SCHEMA)
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = stored(lines, "delivered-lines")
    splits = lines.groupBy("path", "start").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    shifts = splits.select("path", "start", (before + 1 - F.col("first")).alias("shift"))
    return lines.join(shifts, ["path", "start"]).select(
        F.substring("path", len(full_path(spark, root)) + 2, 1 << 30).alias("file_name"),
        (F.col("place") + F.col("shift")).cast("int").alias("line_no"),
        "line",
    )


def full_path(spark: SparkSession, folder: str) -> str:
    """The folder as listings and scans name it: with its file system, without a final slash."""
    path, fs = hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()
