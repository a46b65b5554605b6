"""Schema drift repair for pages whose columns the portal reordered, added, dropped or renamed.

Fields are moved with their original quoting, so values are never decoded or changed. Each page is
repaired within its own row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from civiclake.algorithms.frames import with_column_barrier
from civiclake.functions.csv_text import (
    data_records,
    header_fields,
    raw_fields,
    unquote,
)
from civiclake.functions.text import lower_ascii
from civiclake.operators.pages import filter_csv_files
from civiclake.schema import LANDING_COLUMNS


def repair_drifted_pages(files: DataFrame) -> DataFrame:
    """Return each CSV file with a drifted header, with `content` aligned to the landing schema.

    Each expected column maps to the first field with the same name, ignoring ASCII case. Failing
    that, it maps to the field at the same position if that field's name is not in the schema, and
    is otherwise null. `unplaced` lists unmapped non-null values with their record number and header
    name. `rejected` lists records with a value beyond the last column of the file's header.
    """
    expected_header = lit(list(LANDING_COLUMNS))
    header = col("header")
    names = col("names")
    source_indices = col("sources")

    def resolve_source_index(name: Column, index: Column) -> Column:
        position = array_position(names, name).cast("int")
        is_renamed = ~array_contains(expected_header, get(names, index))
        return when(position > 0, position - 1).when(is_renamed, index).otherwise(-1)

    def fits_header(fields: Column) -> Column:
        extra_fields = F.slice(fields, size(header) + 1, size(fields))
        return forall(extra_fields, lambda field: field.isin("", '""'))

    def format_record(fields: Column) -> Column:
        line = array_join(transform(source_indices, lambda i: get(fields, i)), ",", "")
        # Use CRLF: with a bare LF, a trailing CR in the last field would be lost on read.
        return concat(line, lit("\r\n"))

    def get_unmapped_values(fields: Column, record_index: Column) -> Column:
        def build_entry(i: Column) -> Column:
            text = unquote(fields[i]).alias("value")
            return struct(
                (record_index + 1).alias("record"), header[i].alias("header_name"), text
            )

        return transform(F.filter("spare", lambda i: get(fields, i) != ""), build_entry)

    pages = with_column_barrier(
        filter_csv_files(files), "header", header_fields(col("content"))
    )
    pages = pages.filter(header != expected_header)
    for name, column in {
        "names": transform(header, lower_ascii),
        "sources": transform(expected_header, resolve_source_index),
        "spare": array_except(sequence(lit(0), size(header) - 1), source_indices),
        "records": transform(data_records(col("content")), raw_fields),
        "fitting": F.filter("records", fits_header),
    }.items():
        pages = with_column_barrier(pages, name, column)
    header_line = lit(",".join(LANDING_COLUMNS) + "\r\n")
    rejected_records = F.filter("records", lambda fields: ~fits_header(fields))
    return pages.select(
        "file_name",
        concat_ws("", header_line, transform("fitting", format_record)).alias(
            "content"
        ),
        flatten(transform("fitting", get_unmapped_values)).alias("unplaced"),
        transform(rejected_records, lambda fields: array_join(fields, ",")).alias(
            "rejected"
        ),
    )
