"""Lossless delimited text I/O: null is written as an empty field and an empty string as two quotes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from skyledger.operators.frames import to_ddl, text_columns

OPEN_QUOTE = "open_quote"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"

# Spark's CSV reader replaces an unquoted empty field with this value, then converts it to null. A
# fixed sentinel could collide with real data, and the default also turns quoted empty strings into null.
_NULL_SENTINEL = uuid.uuid4().hex


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting options. Quotes inside a field are escaped by doubling.

    ``compression`` applies only to writes; reads infer it from the file extension. ``multi_line``
    allows line breaks in quoted fields, but makes even uncompressed files unsplittable.
    """

    delimiter: str = "|"
    quote: str = '"'
    header: bool = True
    quote_all: bool = False
    compression: str = "none"
    line_separator: str = "\n"
    multi_line: bool = True

    @property
    def options(self) -> dict[str, str | bool]:
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "charToEscapeQuoteEscaping": self.quote,
            "header": self.header,
            "lineSep": self.line_separator,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


PIPE_DELIMITED = Dialect()
GZIP_DELIMITED = Dialect(compression="gzip")
FULLY_QUOTED = Dialect(quote_all=True)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Mapping[str, str],
    dialect: Dialect = PIPE_DELIMITED,
    file_pattern: str = "*",
) -> DataFrame:
    """Read plain or compressed files, folders or globs, mapping fields to ``columns`` by position.

    Corrupt records are not detected here; use ``audit_delimited`` to check for them.
    """
    reader = spark.read.schema(to_ddl(columns)).options(
        **dialect.options,
        multiLine=dialect.multi_line,
        nullValue=_NULL_SENTINEL,
        pathGlobFilter=file_pattern,
    )
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def audit_delimited(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    dialect: Dialect,
    file_pattern: str = "*",
) -> DataFrame:
    """Return the record count (``n_records``) and a validity flag (``sound``) for each ``file``.

    A file is invalid if a record has the wrong field count, a quote is unclosed, or the parsed records do not
    account for all lines. Lines and quotes are counted in the raw text, independently of the CSV parser.
    """
    file_col = col("_metadata.file_path").alias("file")
    text_df = spark.read.text(
        path, lineSep=dialect.line_separator, pathGlobFilter=file_pattern
    )
    n_unbalanced_lines = count_if(_has_open_quote(col("value"), dialect))
    raw_counts_df = text_df.groupBy(file_col).agg(
        (count("*") - int(dialect.header)).alias("n_lines"),
        (n_unbalanced_lines % 2 if dialect.multi_line else n_unbalanced_lines).alias(
            "n_open_quotes"
        ),
    )
    corrupt_col = spark.conf.get("spark.sql.columnNameOfCorruptRecord")
    records_df = read_delimited(
        spark, path, text_columns([*fields, corrupt_col]), dialect, file_pattern
    )
    n_breaks = _count_occurrences(
        concat_ws(dialect.delimiter, *fields), dialect.line_separator
    )
    parsed_counts_df = records_df.groupBy(file_col).agg(
        count("*").alias("n_records"),
        F.sum(n_breaks + 1).alias("n_lines_read"),
        count(corrupt_col).alias("n_damaged"),
    )
    counts_df = raw_counts_df.join(parsed_counts_df, "file", "full").fillna(0)
    return counts_df.withColumn(
        "sound", expr("n_lines = n_lines_read AND n_open_quotes = 0 AND n_damaged = 0")
    )


def split_lines(
    lines_df: DataFrame, fields: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Replace the ``line`` column with one string column per field, parsing each line independently.

    A line with an unclosed quote or the wrong field count gets null fields, with its text in ``raw_line``
    and the error in ``reason``. Both columns are null for valid lines.
    """
    delimiter = re.escape(dialect.delimiter)
    quote = re.escape(dialect.quote)
    line = expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    field_pattern = lit(
        f"((?:[^{delimiter}{quote}]++|{quote}[^{quote}]*+{quote})*+){delimiter}"
    )
    tokens = when(~line.contains(dialect.quote), split(line, delimiter)).when(
        ~_has_open_quote(line, dialect),
        regexp_extract_all(concat(line, lit(dialect.delimiter)), field_pattern),
    )
    n_tokens = array_size("parts")
    reason = when(n_tokens.isNull(), OPEN_QUOTE).when(
        n_tokens < len(fields), TOO_FEW_FIELDS
    )
    reason = reason.when(n_tokens > len(fields), TOO_MANY_FIELDS)

    def parse_field(token: Column) -> Column:
        unquoted = regexp_replace(
            token, f"{quote}((?:[^{quote}]++|{quote}{quote})*+){quote}", "$1"
        )
        unescaped = replace(unquoted, lit(dialect.quote * 2), lit(dialect.quote))
        value = when(token.contains(dialect.quote), unescaped).otherwise(token)
        return when((n_tokens == len(fields)) & (token != ""), value)

    # The explode blocks predicate pushdown, which would split the line again for each downstream filter.
    return lines_df.withColumn("parts", explode(array(tokens))).select(
        *(name for name in lines_df.columns if name != "line"),
        *(
            parse_field(get("parts", index)).alias(name)
            for index, name in enumerate(fields)
        ),
        when(reason.isNotNull(), col("line")).alias("raw_line"),
        reason.alias("reason"),
    )


def write_delimited(
    df: DataFrame,
    folder: str,
    dialect: Dialect = PIPE_DELIMITED,
    folder_columns: Sequence[str] = (),
    mode: str = "errorifexists",
    keep_other_folders: bool = False,
) -> None:
    """Write delimited files partitioned by ``folder_columns``, using the given Spark save mode.

    ``keep_other_folders`` enables dynamic partition overwrite, which preserves partitions that receive no rows.
    """
    writer = (
        df.write.mode(mode).partitionBy(list(folder_columns)).options(**dialect.options)
    )
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
    )
    writer.csv(
        folder,
        quoteAll=dialect.quote_all,
        emptyValue=dialect.quote * 2,
        compression=dialect.compression,
    )


def _has_open_quote(line: Column, dialect: Dialect) -> Column:
    return _count_occurrences(line, dialect.quote) % 2 == 1


def _count_occurrences(text: Column, substring: str) -> Column:
    matched_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (matched_bytes / len(substring.encode())).cast("bigint")
