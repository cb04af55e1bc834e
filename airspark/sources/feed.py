"""Parsing delivered CSV files that arrive as a table of text lines.

Each delivered file is stored as rows ``(line_id, file_name, line_no,
line)``; line 1 of a file is its header. Headers vary between deliveries
(padding, order, a byte-order mark, snake case), so fields are bound to
columns by their normalised header name, never by position.

Everything here runs as Spark column expressions on the executors: a
quote-aware regular-expression split, trimming and unquoting, NULL tokens,
strict format checks and ``try_cast``. A line that fails a check is not
dropped but set aside with the reason for its first failed check, so every
non-blank data line ends up either loaded or quarantined.

The headers (one row per file) join the data lines on ``file_name``. They
are broadcast when a bounded count shows there are few enough files, and
otherwise shuffled with the lines like any other join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark import schemas
from airspark.operators.joins import broadcast_if_bounded
from airspark.session import checkpointed, job_dir
from airspark.sources.snapshots import write_new_copy

# Text that stands for a missing value in a delivered field.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# A comma that is followed by an even number of double quotes lies outside quotes.
FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
TIME_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$"
WHOLE_NUMBER = r"^[+-]?\d+(\.0*)?$"
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
INTEGER_TEXT = r"^[+-]?\d+$"
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

FIELD_COUNT = len(schemas.READING_COLUMNS)
PARSED_COLUMNS = ["file_name", "line_no", *schemas.READING_COLUMNS]


def clean_line(line, line_no) -> Column:
    """The line without trailing carriage returns and, on line 1, without a byte-order mark."""
    text = F.regexp_replace(line, "\r+$", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def strip(text) -> Column:
    """Text without the spaces and tabs around it."""
    return F.btrim(text, F.lit(" \t"))


def is_blank(text) -> Column:
    return strip(text) == ""


def split_fields(text) -> Column:
    """Fields of a CSV line, splitting only on commas outside double quotes."""
    return F.split(text, FIELD_SPLIT, -1)


def unquote(field, trim: bool = True) -> Column:
    """A field without its enclosing double quotes; a doubled quote inside becomes one."""
    f = strip(field) if trim else field
    inner = F.regexp_extract(f, r'^(\s*)"(.*)"(\s*)$', 2)
    quoted = f.rlike(r'^\s*".*"\s*$')
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)
    return strip(value) if trim else value


def normalize_name(raw) -> Column:
    """Header name to column name: trim; space, '(' and '.' to '_'; drop ')'; lower-case."""
    name = F.regexp_replace(raw, r"^\s+|\s+$", "")
    name = F.regexp_replace(name, r"[ (.]", "_")
    name = F.regexp_replace(name, r"\)", "")
    return F.lower(name)


def null_token(value) -> Column:
    return value.isin(*NULL_TOKENS)


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in a folder, in the shape that ``parse_lines`` takes.

    Every newline ends a line, even inside quotes, so large files are read by
    many tasks at once. Only ``line_no`` 1 is exact: it marks each file's first
    line, and all others have 2. Files go by their names without the folder.
    """
    # Spark gives names as in a URL, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.monotonically_increasing_id().alias("line_id"), name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    # Numbers depend on how the files are split, so they are stored before anything is compared with them.
    lines = spark.read.parquet(write_new_copy(lines, job_dir(spark, "delivered-lines")))
    first = lines.where("block = 0").groupBy("file_name").agg(F.min("line_id").alias("first"))
    return (lines.join(broadcast_if_bounded(checkpointed(first)), "file_name")
            .select("line_id", "file_name", F.when(F.col("line_id") == F.col("first"), 1).otherwise(2).alias("line_no"), "line"))


# ----------------------------------------------------------------- headers

def header_fields(feed: DataFrame) -> DataFrame:
    """One row per file and header field: position, raw name and column name."""
    headers = feed.where(F.col("line_no") == 1).select(
        "file_name", clean_line(F.col("line"), F.col("line_no")).alias("_h"))
    return (headers.select("file_name", F.posexplode(split_fields("_h")).alias("_pos", "_raw"))
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("position"),
                    unquote(F.col("_raw"), trim=False).alias("raw_name"))
            .withColumn("column_name", normalize_name(F.col("raw_name"))))


def header_bindings(feed: DataFrame) -> DataFrame:
    """Per file, the 1-based field position of each reading column (0 when absent)."""
    names = (feed.where(F.col("line_no") == 1)
             .select("file_name", F.transform(
                 split_fields(clean_line(F.col("line"), F.col("line_no"))),
                 lambda f: normalize_name(unquote(f, trim=False))).alias("_names")))
    return names.select("file_name", *[
        F.array_position("_names", c).cast("int").alias(f"_pos_{c}")
        for c in schemas.READING_COLUMNS])


# ----------------------------------------------------------------- lines

def _field(pos_col: str) -> Column:
    pos = F.col(pos_col)
    return F.when((pos > 0) & (pos <= F.size("_fields")),
                  unquote(F.element_at("_fields", pos)))


def _integer_part(v: Column) -> Column:
    return F.regexp_extract(v, r"^([+-]?\d+)", 1)


# Reading column, the check its text must pass, its type, and how to prepare the text.
_FIELD_RULES = (
    ("measurement_date", TIME_FORMAT, "timestamp_ntz", None),
    ("station_code", WHOLE_NUMBER, "bigint", _integer_part),
    ("item_code", WHOLE_NUMBER, "bigint", _integer_part),
    ("average_value", PLAIN_DECIMAL, schemas.VALUE.simpleString(), None),
    ("instrument_status", WHOLE_NUMBER, "int", _integer_part),
)


def parse_lines(feed: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line, typed where it parses, with the first failed check.

    Columns: ``line_id``, ``file_name``, ``line_no``, ``line`` (as stored),
    the five reading columns (NULL when the line is bad) and ``reason``
    (NULL for a good line). Header lines are taken from ``headers`` when
    given (any rows of the feed's shape; only line 1 of each file is used),
    so a slice of a file can be parsed with the header it lacks.

    The work is staged in separate projections (field text, then typed
    values, then the outcome) so that each regular expression runs once
    per field and the generated code stays small enough for whole-stage
    code generation.
    """
    bindings = broadcast_if_bounded(checkpointed(header_bindings(headers if headers is not None else feed)))
    lines = (feed.where(F.col("line_no") > 1)
             .withColumn("_text", clean_line(F.col("line"), F.col("line_no")))
             .where(~is_blank(F.col("_text")))
             .join(bindings, "file_name", "left")
             .withColumn("_fields", split_fields(F.col("_text"))))
    bound = F.lit(True)
    for c in schemas.READING_COLUMNS:
        bound = bound & (F.coalesce(F.col(f"_pos_{c}"), F.lit(0)) > 0)
    base = ["line_id", "file_name", "line_no", "line"]
    texts = lines.select(*base, bound.alias("_bound"), F.size("_fields").alias("_nf"),
                         *[_field(f"_pos_{c}").alias(f"_t_{c}") for c, *_ in _FIELD_RULES])
    typed_cols = []
    for c, pattern, sql_type, prepare in _FIELD_RULES:
        t = F.col(f"_t_{c}")
        src = prepare(t) if prepare is not None else t
        typed_cols += [(t.isNull() | null_token(t)).alias(f"_n_{c}"),
                       F.when(t.rlike(pattern), src.try_cast(sql_type)).alias(f"_v_{c}")]
    typed = texts.select(*base, "_bound", "_nf", *typed_cols)

    def failed(c):
        return ~F.col(f"_n_{c}") & F.col(f"_v_{c}").isNull()

    reason = (F.when(~F.col("_bound"), F.lit("header does not name all five columns"))
              .when(F.col("_nf") != FIELD_COUNT,
                    F.concat(F.lit("expected 5 fields, found "), F.col("_nf").cast("string"))))
    for c, *_ in _FIELD_RULES:
        reason = reason.when(failed(c), F.lit(f"bad {c}"))
    checked = typed.select(*base, reason.alias("reason"),
                           *[F.col(f"_n_{c}") for c, *_ in _FIELD_RULES],
                           *[F.col(f"_v_{c}") for c, *_ in _FIELD_RULES])
    good = F.col("reason").isNull()
    return checked.select(*base, "reason", *[
        F.when(good & ~F.col(f"_n_{c}"), F.col(f"_v_{c}")).alias(c) for c, *_ in _FIELD_RULES])


def good_rows(parsed: DataFrame, with_line_id: bool = False) -> DataFrame:
    """The lines that parsed, as typed readings with their file and line number."""
    extra = ["line_id"] if with_line_id else []
    return parsed.where(F.col("reason").isNull()).select(*extra, *PARSED_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """The lines that did not parse, unchanged, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def file_counts(feed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per delivered file: data lines, loaded lines and set-aside lines.

    Files with a header and nothing else appear with zeros.
    """
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad"))
    files = feed.select("file_name").distinct()
    return (files.join(per_file, "file_name", "left")
            .select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("data_lines", "loaded", "bad")]))


def inferred_types(feed: DataFrame) -> DataFrame:
    """Per file and header column, the type a schema-inferring CSV reader would choose.

    Only data lines with exactly five fields count; NULL tokens are ignored.
    The order of preference is bigint, double, timestamp, then string; a
    column without values is string.
    """
    lines = (feed.where(F.col("line_no") > 1)
             .withColumn("_text", clean_line(F.col("line"), F.col("line_no")))
             .where(~is_blank(F.col("_text")))
             .withColumn("_fields", split_fields(F.col("_text")))
             .where(F.size("_fields") == FIELD_COUNT))
    values = (lines.select("file_name", F.posexplode("_fields").alias("_pos", "_raw"))
              .select("file_name", (F.col("_pos") + 1).cast("int").alias("position"),
                      unquote(F.col("_raw")).alias("_v"))
              .where(~null_token(F.col("_v"))))
    is_time = F.col("_v").rlike(TIME_FORMAT) & F.col("_v").try_cast("timestamp_ntz").isNotNull()
    stats = values.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_and(F.col("_v").rlike(INTEGER_TEXT)).alias("_int"),
        F.bool_and(F.col("_v").rlike(NUMBER_TEXT)).alias("_num"),
        F.bool_and(is_time).alias("_time"))
    kind = (F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("string"))
            .when(F.col("_int"), F.lit("bigint"))
            .when(F.col("_num"), F.lit("double"))
            .when(F.col("_time"), F.lit("timestamp"))
            .otherwise(F.lit("string")))
    names = header_fields(feed).select("file_name", "position", "column_name")
    return (names.join(stats, ["file_name", "position"], "left")
            .select("file_name", "column_name", kind.alias("inferred_type")))
