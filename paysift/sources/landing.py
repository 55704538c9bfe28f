"""Landed CSV transaction files: binding by header, validation and quarantine.

A landed file's first line is its header. Columns bind by name, so files
with reordered or extra columns load correctly; ``isFlaggedFraud`` is
optional. Each data line is split on commas (double-quoted fields keep their
commas and lose their quotes) and must have exactly as many fields as its
header. Lines that fail go to a quarantine with the reason, so together the
loaded and rejected lines cover every data line.

The parser works on rows of ``(file_name, line_no, line)``. Such rows come
either from a stored table of landed lines or from files on disk. Large files are
read in byte ranges by :func:`read_landed_files`; streams take small files whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions import balance_anomaly_flag, normalize_type
from paysift.operators.joins import join_small
from paysift.schema import MONEY_FIELDS, TEXT_FIELDS, TRANSACTION_FIELDS, WHOLE_FIELDS
from paysift.session import materialize, spread

# One CSV field: a double-quoted run (quotes doubled inside) or a run without commas,
# starting at the line start or right after a comma (a lookbehind, so an empty field
# before a separator is not skipped). A quoted run must end its field; with text after the
# closing quote the field is taken as it stands. Possessive runs need no stack, however long.
_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
# A finite decimal or scientific number with no spaces or digit separators.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Byte-order mark some writers put at the start of a file.
_BOM = "\ufeff"

LOADED_COLUMNS = (
    "file_name",
    "line_no",
    *TRANSACTION_FIELDS,
    "balance_anomaly_flag",
    "ingested_at",
)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files under ``path`` as data lines with their file's header.

    Spark cuts large files into byte ranges, so many tasks read one file. A first pass counts the lines of
    every range and keeps its first line. Running counts then give each line its number in the file, and the first
    line of the first range is the header. Returns ``(file_name, line_no, line, header)`` for lines 2 onward;
    a carriage return stays on its line for the parser to drop.
    """
    # Both passes plan the same ranges, and rows of a range stay together and in order.
    rows = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    ranges = rows.groupBy("file_name", "_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"), F.min_by("line", "_row").alias("_line")
    )
    in_file = Window.partitionBy("file_name").orderBy("_start")
    placed = materialize(
        ranges.select(
            "file_name",
            "_start",
            (F.sum("_n").over(in_file) - F.col("_n") - F.col("_first") + 1).alias("_shift"),
            header_fields(F.first("_line").over(in_file)).alias("header"),
        )
    )
    numbered = join_small(rows, placed, ["file_name", "_start"])
    return numbered.select("file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line", "header").filter(
        F.col("line_no") > 1
    )


def lines_of_files(files: DataFrame, content_col: str = "value") -> DataFrame:
    """Split whole-file rows ``(file_name, <content>)`` into data lines.

    Returns ``(file_name, line_no, line, header)`` for lines 2 onward, where
    ``header`` is the file's column names, parsed once per file. The header
    travels with each line, so no join is needed (which also keeps this
    usable on a stream).
    """
    # A final line feed ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col(content_col), r"\n\z", "")
    parts = files.select("file_name", F.split(body, "\n", -1).alias("_lines"))
    # The header is taken before the lines are dealt out. In one step, every line would carry the whole file along.
    parts = parts.select("file_name", header_fields(F.element_at("_lines", 1)).alias("header"), "_lines")
    lines = parts.select("file_name", "header", F.posexplode("_lines").alias("_i", "line")).filter(F.col("_i") > 0).select(
        "file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line", "header"
    )
    return spread(lines)


def attach_headers(lines: DataFrame) -> DataFrame:
    """Give each stored data line (``line_no > 1``) its file's column names as ``header``.

    Header rows are one per file. The join is left to the planner: adaptive
    execution broadcasts the headers when they turn out small, and at scale
    both sides shuffle on ``file_name``, whose groups are single files.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", header_fields(F.col("line")).alias("header")
    )
    data = spread(lines.filter(F.col("line_no") > 1).select("file_name", "line_no", "line"))
    return data.join(headers, "file_name", "left")


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _unquote(f: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(f, '^"', ""), r'"\z', "")
    return F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.regexp_replace(inner, '""', '"'),
    ).otherwise(f)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line after unquoting.

    Lines without a double quote take a plain split; only quoted lines go
    through the quote-aware pattern.
    """
    quoted = F.transform(F.regexp_extract_all(line, F.lit(_FIELD), 1), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def header_fields(header_line: Column) -> Column:
    """Column names from a header line, without a byte-order mark or carriage return."""
    text = F.regexp_replace(_strip_cr(header_line), f"^{_BOM}", "")
    return F.when(header_line.isNotNull(), csv_fields(text))


def _barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so each stage's values are computed once.

    Without it the optimizer pushes later filters below earlier projections
    and repeats their expressions (the CSV split, number parsing) at every
    use.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def check_landed_lines(lines: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bind, validate and enrich landed lines; ``reason`` is NULL for a loadable line.

    ``lines`` holds data lines as ``file_name, line_no, line, header``
    (see :func:`attach_headers` and :func:`lines_of_files`). The result keeps
    the line text, the ten fields typed (NULL where invalid), ``type``
    upper-cased, ``balance_anomaly_flag``, ``ingested_at`` (one stamp per query
    or micro-batch, ``localtimestamp()`` unless given) and ``reason``.
    """
    stamp = F.localtimestamp() if ingested_at is None else ingested_at
    split = lines.select(
        "file_name",
        "line_no",
        "line",
        F.col("header").alias("_header"),
        csv_fields(_strip_cr(F.col("line"))).alias("_fields"),
    )
    joined = _barrier(split)

    # Stage 1: each field's text, bound by header name (NULL when the header lacks it).
    texts = joined.select(
        "file_name",
        "line_no",
        "line",
        (F.size("_fields") == F.size("_header")).alias("_count_ok"),
        F.size("_header").alias("_n_header"),
        F.size("_fields").alias("_n_fields"),
        *[
            F.try_element_at(
                "_fields", F.array_position("_header", F.lit(name)).cast("int")
            ).alias(f"_t_{name}")
            for name in TRANSACTION_FIELDS
        ],
        *[
            (F.array_position("_header", F.lit(name)) == 0).alias(f"_m_{name}")
            for name in TRANSACTION_FIELDS
        ],
    )
    # Stage 2: typed values; NULL where the text is not a valid value.
    typed = {}
    for name in TRANSACTION_FIELDS:
        t = F.col(f"_t_{name}")
        if name in TEXT_FIELDS:
            typed[name] = F.when(F.length(t) > 0, t)
        else:
            num = F.when(t.rlike(_NUMBER), t.try_cast("double"))
            finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
            if name in WHOLE_FIELDS:
                # Plain digits convert directly: a double would change large numbers.
                digits = F.regexp_replace(t, r"\.0*\z", "")
                whole = finite & (num == F.floor(num)) & (F.abs(num) < F.lit(9.2e18))
                typed[name] = F.when(digits.rlike(r"^[+-]?[0-9]+\z"), digits.try_cast("bigint")).when(
                    whole, num.cast("bigint")
                )
            else:
                typed[name] = F.when(finite, num)
    values = texts.select(
        "file_name",
        "line_no",
        "line",
        "_count_ok",
        "_n_header",
        "_n_fields",
        *[f"_m_{n}" for n in TRANSACTION_FIELDS],
        *[typed[n].alias(n) for n in TRANSACTION_FIELDS],
    )
    values = _barrier(values)
    # Stage 3: the first failure, if any.
    reason = F.coalesce(
        F.when(F.col("_n_header").isNull(), F.lit("file has no header")),
        F.when(
            ~F.col("_count_ok"),
            F.format_string("expected %d fields, found %d", F.col("_n_header"), F.col("_n_fields")),
        ),
        *[
            F.when(F.col(f"_m_{n}"), F.lit(f"header lacks {n}")).when(
                F.col(n).isNull(), F.lit(f"invalid {n}")
            )
            for n in TRANSACTION_FIELDS
        ],
    )
    checked = values.select(
        "file_name",
        "line_no",
        "line",
        *[F.when(F.col("_count_ok"), F.col(n)).alias(n) for n in TRANSACTION_FIELDS],
        reason.alias("reason"),
    )
    return checked.withColumns(
        {
            "type": normalize_type("type"),
            "balance_anomaly_flag": balance_anomaly_flag(),
            "ingested_at": stamp,
        }
    )


def parse_landed_lines(lines: DataFrame, ingested_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (loaded rows, rejected lines) of :func:`check_landed_lines`."""
    checked = check_landed_lines(lines, ingested_at)
    loaded = checked.filter(F.col("reason").isNull()).select(*LOADED_COLUMNS)
    rejected = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return loaded, rejected


assert set(MONEY_FIELDS) | set(TEXT_FIELDS) | set(WHOLE_FIELDS) == set(TRANSACTION_FIELDS)
