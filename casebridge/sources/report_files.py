"""Reader for the regulator's quarterly files: ``$``-delimited UTF-8 text with a header and no quoting.

Lines are read as plain text and split manually, because the CSV parser interprets quotes and
backslashes, pads short lines, and assumes the same column order for all files.

A delivery is either a single file or a ``filename=NAME.parts`` directory of files, each with a header.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    try_url_decode,
    when,
)

from casebridge.operators.relational import broadcast_if_small
from casebridge.schemas import RAW_SCHEMAS
from casebridge.sources.inputs import InputError
from casebridge.sources.tables import overwrite_stage
from casebridge.workspace import materialize

DELIMITER = "$"
PARTS_SUFFIX = ".parts"
_INGEST_METADATA_COLUMNS = ("ingest_order", "filename")


def get_required_columns(name: str) -> list[str]:
    """Return the columns that files of raw table ``name`` must contain, excluding ingest metadata."""
    return [
        column
        for column in RAW_SCHEMAS[name].names
        if column not in _INGEST_METADATA_COLUMNS
    ]


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _extract_delivery_name(uri: Column) -> Column:
    path = _url_decode(uri)
    dir_pattern = f"/filename=([^/]*?)(?:{re.escape(PARTS_SUFFIX)})?/"
    name_from_dir = when(
        path.rlike(dir_pattern), _url_decode(regexp_extract(path, dir_pattern, 1))
    )
    return name_from_dir.otherwise(substring_index(path, "/", -1))


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``filename`` and size in ``bytes`` of each delivery in ``folder`` without opening files."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    sizes = files.select(
        _extract_delivery_name(col("_metadata.file_path")).alias("filename"), "length"
    )
    return sizes.groupBy("filename").agg(F.sum("length").alias("bytes"))


def _read_lines_with_positions(
    spark: SparkSession, folder: str, excluded: Collection[str]
) -> DataFrame:
    """Read each line with its file path, input split and an ``address`` that increases within the split.

    The result is written to storage because a rescan may split the files differently after executors
    are added or removed.
    """
    path = col("_metadata.file_path")
    lines = spark.read.text(folder, recursiveFileLookup=True)
    if excluded:
        lines = lines.filter(~_extract_delivery_name(path).isin(*excluded))
    lines = lines.select(
        col("value").alias("line"),
        path.alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("address"),
    )
    return overwrite_stage(lines, None, "lines")


def _compute_split_layouts(lines: DataFrame) -> DataFrame:
    """Compute each input split's file header, first data line address and global line offset.

    Offsets come from two running totals: one within each delivery, and one across deliveries that
    needs only one row per delivery.
    """

    def count_preceding_lines(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - col("lines")

    is_first_split = col("split_start") == 0
    splits = materialize(
        lines.groupBy("path", "split_start")
        .agg(
            (F.min("address") + is_first_split.cast("int")).alias("first_address"),
            (count("*") - is_first_split.cast("int")).alias("lines"),
            min_by(when(is_first_split, col("line")), "address").alias("header"),
        )
        .withColumn("filename", _extract_delivery_name(col("path")))
    )
    counts = splits.groupBy("filename").agg(F.sum("lines").alias("lines"))
    offsets = counts.select(
        "filename", count_preceding_lines(Window.orderBy("filename")).alias("earlier")
    )
    split_offset = count_preceding_lines(
        Window.partitionBy("filename").orderBy("path", "split_start")
    )
    header = F.max("header").over(Window.partitionBy("filename", "path"))
    joined = splits.join(offsets, "filename")
    return materialize(
        joined.withColumns(
            {"lines_before": joined.earlier + split_offset, "header": header}
        )
    )


def _parse_header(header: str) -> list[str]:
    """Parse column names from a header, suffixing empty, duplicate or reserved ones with their position."""
    names: list[str] = []
    for position, field in enumerate(header.split(DELIMITER), 1):
        name = field.strip().lower()
        while not name or name in names or name in _INGEST_METADATA_COLUMNS:
            name = f"{name or 'column'}_{position}"
        names.append(name)
    return names


def _resolve_header_positions(
    layouts: DataFrame, required: list[str]
) -> tuple[list[str], Column]:
    """Return the union of all files' columns and an expression for their positions in a split's header.

    Collects one row per distinct header to the driver.
    """
    headers, columns = {}, dict.fromkeys(required)
    for header, path in (
        layouts.groupBy("header").agg(F.min(_url_decode(col("path")))).collect()
    ):
        headers[header] = names = _parse_header(header)
        if missing := [column for column in required if column not in names]:
            raise InputError(f"File {path} lacks the columns {', '.join(missing)}")
    columns |= dict.fromkeys(
        name for header in sorted(headers) for name in headers[header]
    )

    def get_positions(names: list[str]) -> Column:
        return lit(
            [names.index(column) if column in names else -1 for column in columns]
        )

    positions = [
        when(col("header") == header, get_positions(headers[header]))
        for header in headers
    ]
    return list(columns), coalesce(*positions, lit(None).cast("array<int>"))


def read_report_files(
    spark: SparkSession,
    folder: str,
    name: str,
    excluded: Collection[str] = (),
    last_order: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Read raw table ``name`` from ``folder`` and return its valid rows and malformed lines.

    A line is malformed if its field count differs from its header's. Values are preserved verbatim,
    except that empty strings become null. Extra columns are appended after the declared ones.
    ``ingest_order`` continues from ``last_order``, ordered by file name and then by line. Deliveries in
    ``excluded`` are not read. Raises ``InputError`` if a file is missing a required column.
    """
    lines = _read_lines_with_positions(spark, folder, excluded)
    layouts = _compute_split_layouts(lines)
    columns, field_positions = _resolve_header_positions(
        layouts, get_required_columns(name)
    )
    header_width = size(split("header", re.escape(DELIMITER)))
    layouts = layouts.withColumns(
        {"places": field_positions, "width": header_width}
    ).drop("header")
    line_index = col("address") - col("first_address")
    data_lines = (
        lines.join(broadcast_if_small(layouts), ["path", "split_start"], "left")
        .filter(line_index >= 0)
        .withColumn("fields", split("line", re.escape(DELIMITER)))
    )
    delimiter_count = octet_length("line") - octet_length(
        replace("line", lit(DELIMITER))
    )
    is_valid = delimiter_count + 1 == col("width")

    exprs = {
        column: nullif(get("fields", get("places", index)), lit(""))
        for index, column in enumerate(columns)
    }
    exprs["ingest_order"] = ingest_order = (
        last_order + col("lines_before") + line_index + 1
    )
    exprs["filename"] = col("filename")
    output_columns = dict.fromkeys([*RAW_SCHEMAS[name].names, *columns])
    valid_df = data_lines.filter(is_valid).select(
        *[exprs[column].alias(column) for column in output_columns]
    )

    reason = format_string("%d fields instead of %d", size("fields"), "width")
    malformed_df = data_lines.filter(~is_valid).withColumns(
        {"ingest_order": ingest_order, "reason": reason}
    )
    return valid_df, malformed_df.select("ingest_order", "filename", "line", "reason")
