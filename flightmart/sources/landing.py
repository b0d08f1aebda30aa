"""Read and restore the text files that upstream producers deliver to the landing folder.

A source file is either a single file or, if it was written in parallel, a folder of part files
named ``source_file=<URL-encoded name>``. Every file and part file starts with one header line.
The layout is inferred from an ancestor folder ``layout=<name>``, falling back to the file extension.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    replace,
    substr,
    substring,
    substring_index,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from flightmart.operators.ordered import with_row_number
from flightmart.session import get_shuffle_partitions
from flightmart.sources.delimited import (
    CSV,
    LAYOUTS,
    TSV,
    Layout,
    parse_lines,
    cast_columns,
)
from flightmart.sources.files import DRAFT_PREFIX, STREAM_OPTIONS, Folder, literal_path
from flightmart.sources.scratch import materialize
from flightmart.sources.table import create_local_df

_SOURCE_FILE_PREFIX = "source_file="
_LAYOUT_PREFIX = "layout="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Names that Spark's readers ignore, and the subset that are only write metadata or in-progress output.
_HIDDEN_FILE_PATTERN = re.compile(r"/(?:\.[^/]*|_[^/=]*)\Z")
_NON_DATA_PATH_PATTERN = re.compile(
    rf"/(?:_SUCCESS|_temporary|\.[^/]*\.crc|\.spark-staging-[0-9a-f-]+|{DRAFT_PREFIX}-[0-9a-f]{{32}})(?:/|\Z)"
)


class HiddenDeliveries(ValueError):
    """Raised for source files that Spark would silently skip. Rename them to load them."""


def require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise if a source file at or under ``path`` has a name that Spark treats as hidden."""
    folder = Folder(spark, path)
    hidden_paths = [
        entry
        for entry in folder.glob_at_any_depth("[_.]*")
        + [folder.path] * folder.is_file()
        if _HIDDEN_FILE_PATTERN.search(entry)
        and not _NON_DATA_PATH_PATTERN.search(entry.removeprefix(folder.path))
    ]
    if hidden_paths:
        raise HiddenDeliveries(
            f"cannot read names that start with '_' or '.': {', '.join(hidden_paths)}"
        )


def layout_folder(landing_dir: str, layout: Layout) -> str:
    """Return the landing subfolder for files whose ``layout`` cannot be inferred from their names."""
    return f"{landing_dir}/{_LAYOUT_PREFIX}{layout.name}"


def read_records(
    spark: SparkSession,
    folder: str,
    layout: Layout | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Read records, with their ``_source_file``, from a folder or a single file in it.

    If ``layout`` is omitted, it is inferred per file, and a file with an unknown layout is an error.
    """
    return _parse_records(_read_text(spark, folder, file_name), layout)


def stream_records(
    spark: SparkSession, folder: str, layout: Layout | None = None
) -> DataFrame:
    """Stream records from new files in ``folder``, parsed as in ``read_records``."""
    require_no_hidden_files(spark, folder)
    reader = spark.readStream.schema("value string").options(
        **(_TEXT_OPTIONS | STREAM_OPTIONS)
    )
    return _parse_records(reader.text(literal_path(folder)), layout)


def read_lines(
    spark: SparkSession, folder: str, file_name: str | None = None
) -> DataFrame:
    """Read non-header lines as (``source_file``, ``line_text``) from a folder or a single file in it."""
    return _drop_headers(_read_text(spark, folder, file_name))


def read_numbered_lines(
    spark: SparkSession, folder: str, layout_filter: Layout | None = None
) -> DataFrame:
    """Read (``source_file``, ``line_no``, ``line_text``), numbered from 1 per file, optionally for one layout."""
    text_df = _read_text(spark, folder)
    if layout_filter:
        text_df = text_df.filter(_layout_name() == layout_filter.name)
    lines = text_df.select(
        _source_file_name().alias("source_file"),
        _line_text().alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("scan_order"),
    )
    numbered_lines = with_row_number(
        materialize(lines), ["file_path"], ["file_block_start", "scan_order"], "line_no"
    )
    return numbered_lines.select("source_file", "line_no", "line_text")


def list_source_files(df: DataFrame) -> DataFrame:
    """Return the ``source_file`` of every input file or part file of ``df``, including those with no records.

    Reuses the DataFrame's existing file listing, so files that arrive later appear in neither ``df`` nor the result.
    """
    files = create_local_df(
        df.sparkSession, [(path,) for path in df.inputFiles()], "path string"
    )
    return files.select(_source_file_name("path").alias("source_file"))


def read_multiline_records(
    spark: SparkSession, folder: str, layout: Layout
) -> DataFrame:
    """Read records from well-formed files whose quoted fields may contain line breaks.

    These files are not splittable because record boundaries cannot be found mid-file, so each is read
    by one task. For single-line records, prefer ``read_lines``, which splits large files.
    """
    require_no_hidden_files(spark, folder)
    untyped_df = spark.read.schema(
        ", ".join(f"{name} string" for name in layout.fields)
    ).csv(
        literal_path(folder),
        sep=layout.delimiter,
        header=True,
        multiLine=True,
        escape='"',
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        recursiveFileLookup=True,
    )
    return cast_columns(
        untyped_df.withColumn("_source_file", _source_file_name()),
        layout,
        "_source_file",
    )


def restore_files(lines: DataFrame, folder: str, lines_per_part: int = 100_000) -> None:
    """Restore source files to ``folder`` from archived (``source_file``, ``line_no``, ``line_text``) rows.

    Large files are written by multiple tasks as part files, each with a copy of the header.
    """
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    is_header = col("line_no") == 1
    assigned_lines = lines.select(
        replace(url_encode("source_file"), lit("+"), lit(" ")).alias("source_file"),
        pmod(
            F.hash("source_file") + floor(col("line_no") / lines_per_part),
            num_partitions,
        ).alias("task"),
        "line_no",
        "line_text",
    )
    header = coalesce(
        F.max("line_text").over(Window.partitionBy("source_file")), lit("")
    )
    headers = (
        assigned_lines.select(
            "source_file", "task", when(is_header, col("line_text")).alias("line_text")
        )
        .distinct()
        .withColumn("line_text", header)
        .distinct()
    )
    (
        assigned_lines.filter(~is_header)
        .unionByName(headers, allowMissingColumns=True)
        .repartitionById(num_partitions, col("task").cast("int"))
        .sortWithinPartitions("source_file", asc_nulls_first("line_no"))
        .select("source_file", "line_text")
        .write.mode("append")
        .partitionBy("source_file")
        .text(folder, lineSep="\r\n")
    )


def _read_text(
    spark: SparkSession, folder: str, file_name: str | None = None
) -> DataFrame:
    path = f"{folder}/{file_name}" if file_name else folder
    text_df = spark.read.options(**_TEXT_OPTIONS).text(literal_path(path))
    require_no_hidden_files(spark, path)
    return text_df


def _parse_records(text_df: DataFrame, layout: Layout | None) -> DataFrame:
    if layout:
        return parse_lines(_drop_headers(text_df), layout)
    # Spark pushes path predicates down to the file listing, so each file is still read only once.
    csv_df, tsv_df = (
        _parse_records(text_df.filter(_layout_name() == fmt.name), fmt)
        for fmt in (CSV, TSV)
    )
    return csv_df.unionByName(tsv_df, allowMissingColumns=True)


def _layout_name() -> Column:
    path = col("_metadata.file_path")
    file_name = _source_file_name()
    extension = regexp_extract(
        lower(file_name), r"\.([a-z]+?)(?:\.(?:gz|bz2|zst))?\z", 1
    )
    return coalesce(
        *(when(path.contains(f"/{_LAYOUT_PREFIX}{name}/"), name) for name in LAYOUTS),
        # Fast path for common file names, which need no URL decoding.
        *(
            when(path.endswith(f".{name}") | path.contains(f".{name}/part-"), name)
            for name in LAYOUTS
        ),
        when(extension.isin(*LAYOUTS), extension),
        raise_error(concat(lit("cannot tell the layout of "), file_name)),
    )


def _line_text() -> Column:
    """Strip the carriage return of a CRLF line ending, preserving any other carriage returns as data."""
    value = col("value")
    # Slice bytes to avoid counting the line's characters twice.
    stripped = substring(value.cast("binary"), 1, octet_length(value) - 1).cast(
        "string"
    )
    return when(value.endswith("\r"), stripped).otherwise(value)


def _source_file_name(path_col: str = "_metadata.file_path") -> Column:
    def decode_name(text: Column, times: int) -> Column:
        # Use a fast path: this runs for every line, and most names contain no escapes other than %20.
        spaces_decoded = replace(text, lit("%20"), lit(" "))
        for _ in range(times):
            text = url_decode(replace(text, lit("+"), lit("%2B")))
        return when(spaces_decoded.contains("%"), text).otherwise(spaces_decoded)

    parent = substring_index(substring_index(path_col, "/", -2), "/", 1)
    # A part-file folder's name is encoded three times: as a URI, as a partition value, and by the producer.
    partition_value = decode_name(
        substr(parent, lit(len(_SOURCE_FILE_PREFIX) + 1)), times=3
    )
    return (
        when(parent == _SOURCE_FILE_PREFIX + _HIVE_DEFAULT_PARTITION, "")
        .when(parent.startswith(_SOURCE_FILE_PREFIX), partition_value)
        .otherwise(decode_name(substring_index(path_col, "/", -1), times=1))
    )


def _drop_headers(text_df: DataFrame) -> DataFrame:
    """Drop the first line of each file, by position, in one pass and without a shuffle.

    The text source has no line numbers, and the CSV source's ``header`` option also drops tab-only
    lines, which are valid records here. A task reads its splits sequentially, so a header is
    the first row of a split that starts at byte offset 0.
    """

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_split_id = None
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            is_split_start = np.append(
                split_ids[0] != previous_split_id, split_ids[1:] != split_ids[:-1]
            )
            is_header = is_split_start & (batch["file_block_start"].to_numpy() == 0)
            previous_split_id = split_ids[-1]
            yield batch.select(["source_file", "line_text"]).filter(~is_header)

    lines = text_df.select(
        _source_file_name().alias("source_file"),
        _line_text().alias("line_text"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        "_metadata.file_block_start",
    )
    return lines.mapInArrow(drop_first_lines, "source_file string, line_text string")
