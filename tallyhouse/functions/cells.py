"""Parse CSV cells into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_replace, replace, when
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

# Accepted formats for each type. A plain cast would also accept " 12" as a number and
# "1500" as a year.
_TYPE_PATTERNS = {
    IntegralType: r"[+-]?\d+",
    DecimalType: r"[+-]?(\d+(\.\d*)?|\.\d+)",
    TimestampNTZType: r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
}


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``. Malformed or overflowing values become null, never an error."""
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return when(cell.rlike(rf"\A{pattern}\z"), cell.try_cast(data_type))
    return cell.try_cast(data_type)


def cell_count(line: Column) -> Column:
    """Count the cells in a CSV line as the number of unquoted commas plus one."""
    unquoted = regexp_replace(line, r'(?<![^,])("[^"]*+("|\z))++', "")
    return length(unquoted) - length(replace(unquoted, lit(","))) + 1
