"""Read CSV exports with an explicit schema, without dropping malformed records.

Cells map to columns by position, regardless of the header. Extra cells are ignored, and a missing,
empty or malformed cell becomes null while the rest of its line is kept. An export is either a set
of files or a table of raw lines with the columns ``file_name``, ``line_no`` and ``line``.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    from_csv,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse.functions.cells import try_cast_cell

# Quotes inside a quoted cell are escaped by doubling, and backslashes are literal.
_DIALECT = {"escape": '"'}
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,]*+'
# Spark's parser fails on a line with more cells than this.
_MAX_COLUMNS = 20_480

# Make Spark's CSV reader skip the header and return whole lines, splitting only on line feeds.
_RAW_LINE_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "sep": "\uffff\ufffe\uffff",
    "quote": "",
}

LINES_PER_CHUNK = 2_000_000
_CHUNK_COL = "piece"


def _string_schema_ddl(schema: StructType) -> str:
    return ", ".join(f"`{name}` string" for name in schema.names)


def _typed_columns(schema: StructType) -> list[Column]:
    return [
        try_cast_cell(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def _extract_cells(schema: StructType) -> Column:
    """Parse ``line`` into one string column per schema field."""
    truncated_line = regexp_extract(
        "line", rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{0,{len(schema) - 1}}}", 0
    )
    line = when(octet_length("line") < _MAX_COLUMNS, col("line")).otherwise(
        truncated_line
    )
    # The generator ensures each line is parsed once, rather than again for every filter on a cell.
    return inline(array(from_csv(line, _string_schema_ddl(schema), _DIALECT)))


def split_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split data lines into string columns, keeping the file name, line number and raw line."""
    records = lines.filter((col("line_no") != 1) & (trim("line") != ""))
    return records.select("file_name", "line_no", "line", _extract_cells(schema))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data lines into typed columns, keeping the file name, line number and raw line."""
    cells = split_lines(lines, schema)
    return cells.select("file_name", "line_no", "line", *_typed_columns(schema))


def read_csv_files(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Read a CSV file or folder into typed records, each with its source file name.

    Pass ``spark.read`` as ``reader``, or ``spark.readStream`` to watch the folder for new files.
    """
    lines = reader.schema("line string").options(**_RAW_LINE_OPTIONS).csv(path)
    if _CHUNK_COL in lines.columns:
        file_name = regexp_replace(_CHUNK_COL, r"\.part-?\d+\z", "")
    else:
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines = lines.select(
        file_name.alias("file_name"), rtrim("line", lit("\r")).alias("line")
    )
    return lines.select("file_name", _extract_cells(schema)).select(
        "file_name", *_typed_columns(schema)
    )


def write_csv_files(
    lines: DataFrame,
    folder: str,
    schema: StructType,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> None:
    """Append raw lines to a folder as CSV files, partitioned by file name and in line order.

    Large files are split into chunks, so no task writes more than ``lines_per_chunk`` lines of one.
    Each chunk starts with a header and is stored in a subfolder like ``piece=orders_07.csv.part0``.
    """
    chunk_index = floor(col("line_no") / lines_per_chunk)
    chunked = lines.withColumn(
        _CHUNK_COL, concat("file_name", lit(".part"), chunk_index)
    )
    # Spark's reader skips a line of tabs or other control characters unless it is quoted.
    needs_quoting = col("line").rlike(r"\A *+[\x00-\x20]+\z")
    line = when(needs_quoting, format_string('"%s"', "line")).otherwise(col("line"))
    records = chunked.filter(col("line_no") != 1).select(
        _CHUNK_COL, "line_no", line.alias("line")
    )
    original_header = when((col("line_no") == 1) & (trim("line") != ""), line)
    headers = chunked.groupBy(_CHUNK_COL).agg(
        coalesce(F.max(original_header), lit(",".join(schema.names))).alias("line")
    )
    (
        records.unionByName(headers, allowMissingColumns=True)
        .repartition(_CHUNK_COL)
        .sortWithinPartitions(_CHUNK_COL, asc_nulls_first("line_no"))
        .select(_CHUNK_COL, "line")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(_CHUNK_COL)
        .text(folder)
    )
