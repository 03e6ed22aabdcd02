"""CSV drop files: parse lines into fields and bind them by header name.

Stores deliver comma-separated files whose headers may come in any order,
carry extra columns, or lack one.  The drop files arrive as a table of text
lines ``(file_name, line_no, line)``; line 1 of each file is its header.

Parsing runs inside the scan stage with one JVM regular expression per line,
no Python: a field is either double-quoted (a comma inside is literal, a
doubled quote is one quote) or runs to the next comma.  Each data line then
joins its file's header (one row per file) on ``file_name`` and takes every
source column from the position its header name holds.  Adaptive execution
splits the join if one file is very large.

A file is rejected whole, giving no rows, when its header lacks one of the
source header names, when it has no header line, or when any line has a
different number of fields than its header.  Rejections are returned as
``(file_name, reason)`` rows.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import SOURCE_HEADERS

# One field per match, each preceded by its delimiter (the line is parsed
# with a leading comma, so no match is ever empty): a quoted field that ends
# at a comma or the line end, or else everything up to the next comma.  The
# possessive quantifiers take whole runs of unquoted characters at once, so
# the regex engine's recursion depth does not grow with the field length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'

Ingested = namedtuple("Ingested", ["rows", "rejected"])


def split_fields(line: Column) -> Column:
    """The fields of one CSV line as written; an empty field, quoted or not, becomes NULL.

    Quoted fields lose their quotes and doubled quotes become one quote.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(f.isin("", '""'), F.lit(None).cast("string"))
        .when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        )
        .otherwise(f),
    )


def _first_missing_header(header: Column) -> Column:
    names = F.array(*[F.lit(h) for h, _, _ in SOURCE_HEADERS])
    missing = F.filter(names, lambda n: ~F.array_contains(header, n))
    return F.when(F.size(missing) > 0, F.concat(F.lit("missing column: "), missing[0]))


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", split_fields(F.col("line")).alias("fields"))


def file_headers(parsed: DataFrame) -> DataFrame:
    """One row per file with a header line: its field count, the position of
    every source header name (0 when absent) and a header problem, if any.

    Everything that depends only on the header is worked out here, once per
    file, rather than once per data line.
    """
    header = F.col("header")
    return (
        parsed.where(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.first("fields").alias("header"))
        .select(
            "file_name",
            F.size(header).alias("n_header"),
            F.array(
                *[F.array_position(header, F.lit(h)).cast("int") for h, _, _ in SOURCE_HEADERS]
            ).alias("positions"),
            _first_missing_header(header).alias("header_problem"),
        )
    )


def bind_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data lines bound by header name, and the per-file header table.

    The lines carry file_name, line_no, the 19 source columns as text, and
    ``problem`` (NULL when the line is fine, else why its file fails).
    """
    parsed = _parsed(lines)
    headers = file_headers(parsed)
    data = parsed.where(F.col("line_no") >= 2).join(headers, "file_name", "left")
    n_fields = F.size("fields")
    problem = (
        F.when(F.col("n_header").isNull(), F.lit("no header line"))
        .when(F.col("header_problem").isNotNull(), F.col("header_problem"))
        .when(
            n_fields != F.col("n_header"),
            F.format_string("line %d has %d fields, header has %d", F.col("line_no"), n_fields, F.col("n_header")),
        )
    )
    values = []
    for i, (_, name, _) in enumerate(SOURCE_HEADERS):
        position = F.col("positions")[i]
        values.append(F.when(position > 0, F.try_element_at(F.col("fields"), position)).alias(name))
    bound = data.select("file_name", "line_no", *values, problem.alias("problem"))
    return bound, headers


def file_rejections(bound: DataFrame, headers: DataFrame) -> DataFrame:
    """One (file_name, reason) per failing file: a header problem, or the
    first bad line.  Files with only a header line count too."""
    by_header = headers.where(F.col("header_problem").isNotNull()).select(
        "file_name", F.col("header_problem").alias("reason")
    )
    by_line = (
        bound.where(F.col("problem").isNotNull())
        .groupBy("file_name")
        .agg(F.min_by("problem", "line_no").alias("reason"))
    )
    return by_header.unionByName(by_line).groupBy("file_name").agg(F.min("reason").alias("reason"))


def csv_ingest(lines: DataFrame) -> Ingested:
    """Parse every drop file; return accepted rows (text) and rejected files.

    Rows: file_name, line_no and the 19 source columns as written, one per
    data line of every accepted file; repeated lines and re-sent files keep
    their own rows.
    """
    bound, headers = bind_lines(lines)
    rejected = file_rejections(bound, headers)
    rows = bound.join(rejected, "file_name", "left_anti").drop("problem")
    return Ingested(rows, rejected)
