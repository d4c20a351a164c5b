"""Reading the delivered borrower file.

A borrower file arrives as text: twelve fields per line, bound to the borrower
schema by position.  ``credit_lines`` gives those raw text fields from a table
of strings or from CSV files; ``typed_borrowers`` parses them with explicit,
case-sensitive rules; ``field_problems`` lists every field the rules reject so
that a load can quarantine them instead of silently losing values.

Parsing rules (the same in the batch and streaming readers):

* A NULL field or exactly ``NA`` is missing.
* Integer fields take an optional ``-`` and ASCII digits only, and must fit in
  32 bits; ``12.0``, ``1e+05``, ``5,400``, padded or full-width digits are bad.
* Float fields take a decimal number with optional sign, point and exponent,
  surrounding spaces ignored, rounded to the nearest single-precision value;
  ``NaN``, infinities and values beyond the float range are bad.
* A line whose row-number field is exactly ``rowno`` repeats the header and is
  dropped from the typed table.
* A bad field is NULL in the permissive (default) mode and never affects the
  row's other fields; the strict mode fails the job on the first bad field.

All of it is built from Spark expressions, so parsing is a narrow projection
that scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlab import schema as S

MISSING_TOKEN = "NA"
HEADER_KEY = "rowno"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
FLOAT_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

PERMISSIVE = "PERMISSIVE"
FAILFAST = "FAILFAST"


def read_credit_table(spark: SparkSession, path: str) -> DataFrame:
    """The delivered Parquet file, or folder of files, as twelve text columns, bound by position and named without hyphens.

    Spark matches the columns of a folder's files by name, so a field that files name differently would be lost.
    Names that differ only in hyphens are one field here; any other column that only some files have stops the load.
    """
    return credit_lines(read_delivered_parquet(spark, path))


def read_delivered_parquet(spark: SparkSession, path: str) -> DataFrame:
    """All columns of delivered Parquet files, with one column for names that differ only in hyphens."""
    some, every = (clean_column_names(spark.read.option("mergeSchema", merge).parquet(path)) for merge in (False, True))
    unknown = [c for c in every.columns if c not in some.columns]
    if unknown:
        files = spark.read.option("mergeSchema", True).parquet(path)
        names = " OR ".join(f"`{c}` IS NOT NULL" for c in files.columns if c.replace("-", "") in unknown)
        example = files.where(names).select("_metadata.file_path").first()
        raise ValueError(f"only some files of {path} have the columns {', '.join(unknown)}" + (f", for example {example[0]}" if example else ""))
    return every


def named_lines(delivered: DataFrame) -> DataFrame:
    """The twelve text fields of a delivery whose columns bind by name, in the schema's order.

    A column fills the field that its name equals without hyphens; its position means nothing and other columns are
    left out.  A field without a column, or with more than one, stops the load and is named.
    """
    sources = {n: [c for c in delivered.columns if c.replace("-", "") == n] for n in S.BORROWER_COLUMNS}
    for problem, wrong in (("no column for", [n for n, c in sources.items() if not c]),
                           ("several columns for", [n for n, c in sources.items() if len(c) > 1])):
        if wrong:
            raise ValueError(f"the delivery has {problem} {', '.join(wrong)}")
    return delivered.select(*[F.col(f"`{c[0]}`").cast("string").alias(n) for n, c in sources.items()])


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as twelve raw string fields per line.

    Every field is read as text and typed afterwards by the same rules as the
    table form, so malformed numbers are visible instead of being lost inside
    the CSV reader.  Header lines come through as data and are dropped by the
    typed reader.  Empty fields read as NULL.
    """
    return spark.read.csv(path, schema=S.DELIVERED_SCHEMA, header=False, mode=PERMISSIVE)


def credit_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first twelve columns of a delivered table, bound by position, as text.

    Columns named in ``keep`` are no fields of the line; they come through in front.
    """
    fields = [c for c in df.columns if c not in keep]
    if len(fields) < len(S.BORROWER_COLUMNS):
        raise ValueError(
            f"a borrower line needs {len(S.BORROWER_COLUMNS)} fields, got {len(fields)}"
        )
    return df.select(*keep, *[F.col(c).cast("string").alias(c) for c in fields[: len(S.BORROWER_COLUMNS)]])


def is_header(rowno_field: Column) -> Column:
    """True on lines that repeat the header (never NULL)."""
    return F.coalesce(rowno_field == F.lit(HEADER_KEY), F.lit(False))


def is_missing(field: Column) -> Column:
    """True where a field is NULL or exactly ``NA`` (never NULL)."""
    return field.isNull() | (field == F.lit(MISSING_TOKEN))


def parse_field(field: Column, data_type: T.DataType) -> Column:
    """The parsed value of one text field, NULL when missing or malformed."""
    if isinstance(data_type, T.IntegerType):
        return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))
    trimmed = F.trim(field)
    value = trimmed.try_cast("float")
    finite = ~F.isnan(value) & (F.abs(value) <= F.lit(3.4028234663852886e38))
    return F.when(trimmed.rlike(FLOAT_PATTERN) & finite, value)


def is_invalid(field: Column, data_type: T.DataType) -> Column:
    """True where a field is present but does not parse (never NULL)."""
    return ~is_missing(field) & parse_field(field, data_type).isNull()


def typed_borrowers(lines: DataFrame, mode: str = PERMISSIVE) -> DataFrame:
    """Typed twelve-column borrower rows, one per non-header line.

    ``mode="FAILFAST"`` raises on the first field that does not parse instead of
    reading it as NULL.  Column names are the input's, in the input's order.
    """
    lines = credit_lines(lines)
    names = lines.columns
    out = []
    for name, (_, data_type) in zip(names, S.BORROWER_FIELDS):
        field = F.col(name)
        parsed = parse_field(field, data_type)
        if mode == FAILFAST:
            message = F.concat(
                F.lit(f"malformed {name} field: '"), field, F.lit("' on line with rowno "),
                F.coalesce(F.col(names[0]), F.lit("NULL")),
            )
            parsed = F.when(is_invalid(field, data_type), F.raise_error(message)).otherwise(parsed)
        elif mode != PERMISSIVE:
            raise ValueError(f"unknown mode {mode!r}")
        out.append(parsed.cast(data_type).alias(name))
    return lines.where(~is_header(F.col(names[0]))).select(*out)


PROBLEM_SCHEMA = "rowno string, column string, value string, reason string"


def line_problems(names: list[str]) -> Column:
    """The problems of one line, whose twelve fields have these names, as an array (see ``field_problems``)."""
    key, label = F.col(names[0]), F.col(names[1])

    def problem(column: str, value: Column, reason: str) -> Column:
        return F.struct(
            F.lit(column).alias("column"), value.cast("string").alias("value"),
            F.lit(reason).alias("reason"),
        )

    checks = [
        F.when(is_invalid(F.col(n), t), problem(n, F.col(n), "invalid"))
        for n, (_, t) in zip(names, S.BORROWER_FIELDS)
    ]
    checks.append(F.when(is_missing(key), problem(names[0], F.lit(None), "missing key")))
    checks.append(F.when(is_missing(label), problem(names[1], F.lit(None), "missing label")))
    found = F.filter(F.array(*checks), lambda p: p.isNotNull())
    return F.when(is_header(key), F.array(problem(names[0], key, "header"))).otherwise(found)


def field_problems(lines: DataFrame) -> DataFrame:
    """One row per problem found on a delivered line.

    Reasons: ``header`` for a repeated header line; ``invalid`` for a present
    field that does not parse; ``missing key`` and ``missing label`` for a NULL
    or ``NA`` row number or label.  ``value`` is the raw field (NULL for the
    missing reasons) and ``rowno`` the raw row-number field of the line.
    """
    lines = credit_lines(lines)
    return (
        lines.select(F.col(lines.columns[0]).alias("rowno"), F.explode(line_problems(lines.columns)).alias("p"))
        .select("rowno", "p.column", "p.value", "p.reason")
    )


def file_manifest(lines: DataFrame, file_id: str) -> DataFrame:
    """Per delivered file: its lines, the problems on them, and the smallest and largest row number that parses.

    ``lines`` has the file's id and the twelve text fields.  Repeated lines and header lines count as lines.
    """
    names = [c for c in lines.columns if c != file_id]
    counted = lines.select(file_id, F.size(line_problems(names)).alias("problems"),
                           parse_field(F.col(names[0]), T.IntegerType()).alias("rowno"))
    return counted.groupBy(file_id).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("problems").alias("problems"),
        F.min("rowno").alias("first_rowno"), F.max("rowno").alias("last_rowno"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that have no problem at all."""
    lines = credit_lines(lines)
    names = lines.columns
    ok = ~is_header(F.col(names[0])) & ~is_missing(F.col(names[0])) & ~is_missing(F.col(names[1]))
    for n, (_, t) in zip(names, S.BORROWER_FIELDS):
        ok = ok & ~is_invalid(F.col(n), t)
    return typed_borrowers(lines.where(ok))


def delivered_names(lines: DataFrame) -> DataFrame:
    """Header names as delivered and as the schema's names (hyphens removed).

    Read from the lines that repeat the header; one row per position 1 to 12.
    """
    lines = credit_lines(lines)
    names = lines.columns
    return (
        lines.where(is_header(F.col(names[0])))
        .select(F.posexplode(F.array(*[F.col(n) for n in names])).alias("i", "delivered"))
        .distinct()
        .select(
            (F.col("i") + 1).cast("int").alias("position"),
            "delivered",
            F.regexp_replace("delivered", "-", "").alias("name"),
        )
    )


def clean_column_names(df: DataFrame) -> DataFrame:
    """Columns under the schema's names, without hyphens; spellings of one name become one column, where the first stood."""
    spellings: dict[str, list[Column]] = {}
    for c in df.columns:
        spellings.setdefault(c.replace("-", ""), []).append(F.col(f"`{c}`"))
    return df.select(*[F.coalesce(*columns).alias(name) for name, columns in spellings.items()])
