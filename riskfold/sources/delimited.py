"""Loading source tables from delimited text files.

Columns bind by header *name* (an explicit schema would bind by position),
every field is read as text, the usual null spellings become null, and
each required column is parsed into its declared type by name.  Text is
kept exactly as written.  Unparsable numbers become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.expressions import NUMERIC_TEXT
from riskfold.sources.tables import SCHEMAS, MissingColumnsError

# Field spellings read as missing, in any column.
NULL_TOKENS = ("", "NaN", "NA", "N/A", "NULL")

# Required columns per table when loading from text: every declared column
# for the application file, the builders' inputs for the history files.
TEXT_LOAD_COLUMNS: dict[str, tuple[str, ...]] = {
    "application": tuple(SCHEMAS["application"]),
    "bureau": (
        "SK_ID_CURR",
        "SK_ID_BUREAU",
        "CREDIT_ACTIVE",
        "DAYS_CREDIT",
        "AMT_CREDIT_SUM",
        "AMT_CREDIT_SUM_DEBT",
        "AMT_CREDIT_MAX_OVERDUE",
    ),
    "bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"),
    "previous_application": (
        "SK_ID_CURR",
        "SK_ID_PREV",
        "NAME_CONTRACT_STATUS",
        "DAYS_DECISION",
        "AMT_APPLICATION",
        "AMT_CREDIT",
        "AMT_ANNUITY",
        "CNT_PAYMENT",
    ),
    "pos_cash_balance": (
        "SK_ID_CURR",
        "MONTHS_BALANCE",
        "SK_DPD",
        "SK_DPD_DEF",
        "CNT_INSTALMENT",
        "CNT_INSTALMENT_FUTURE",
    ),
    "installments_payments": (
        "SK_ID_CURR",
        "SK_ID_PREV",
        "DAYS_INSTALMENT",
        "DAYS_ENTRY_PAYMENT",
        "AMT_INSTALMENT",
        "AMT_PAYMENT",
    ),
    "column_dictionary": ("Table", "Row", "Description", "Special"),
}


def _nullify(c: Column) -> Column:
    return F.when(c.isin(list(NULL_TOKENS)), F.lit(None).cast("string")).otherwise(c)


def parse_typed(text: Column, spark_type: str) -> Column:
    """Parse text into ``spark_type``; unparsable values become null.

    Integers are read exactly when written as integers and through double
    otherwise ('-12.0' is -12); a fractional value in an integer column is
    unparsable.  Text is returned unchanged.
    """
    if spark_type == "string":
        return text
    numeric = F.when(text.rlike(NUMERIC_TEXT), F.regexp_extract(text, NUMERIC_TEXT, 1).cast("double"))
    if spark_type == "double":
        return numeric
    whole = F.when(numeric == F.floor(numeric), numeric.cast(spark_type))
    return F.coalesce(F.trim(text).try_cast(spark_type), whole)


def read_delimited_text(
    spark: SparkSession, path: str, encoding: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Every field of a header-first, comma-separated file as text.

    Quoted fields may hold commas and doubled quotes; leading and trailing
    spaces are kept.  Files are split across tasks by byte ranges; set
    ``multi_line`` only for files whose quoted fields hold line breaks,
    since each such file must then be read whole by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if encoding:
        reader = reader.option("encoding", encoding)
    return reader.csv(path)


def typed_from_text(raw: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Bind ``columns`` of a text table by header name and parse their types.

    Fails naming every required column missing from the header.
    """
    columns = list(columns or TEXT_LOAD_COLUMNS[table])
    missing = sorted(c for c in columns if c not in raw.columns)
    if missing:
        raise MissingColumnsError(f"{table}: missing required columns in header: {missing}")
    schema = SCHEMAS[table]
    return raw.select(*[parse_typed(_nullify(F.col(c)), schema[c]).alias(c) for c in columns])


def load_delimited(spark: SparkSession, path: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Load one source table from a comma-separated text file into its types."""
    return typed_from_text(read_delimited_text(spark, path), table, columns)


# Java name of the Windows-1252 code page used by the column dictionary file.
WINDOWS_1252 = "windows-1252"
_LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"


def load_windows_1252(spark: SparkSession, path: str, table: str, out_path: str) -> DataFrame:
    """Load a Windows-1252 text file into a typed table written at ``out_path``.

    Spark's text readers accept this code page only with the legacy
    charset setting, so it is switched on for this read and write and
    restored afterwards.  Curly quotes, dashes and the ellipsis decode to
    their Unicode characters.
    """
    previous = spark.conf.get(_LEGACY_CHARSETS, None)
    spark.conf.set(_LEGACY_CHARSETS, "true")
    try:
        raw = read_delimited_text(spark, path, encoding=WINDOWS_1252)
        missing = sorted(c for c in ("Table", "Row", "Description") if c not in raw.columns)
        if missing:
            raise MissingColumnsError(f"{table}: missing required columns in header: {missing}")
        typed = raw.select(
            *[F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in TEXT_LOAD_COLUMNS[table]]
        )
        typed.write.mode("overwrite").parquet(out_path)
    finally:
        if previous is None:
            spark.conf.unset(_LEGACY_CHARSETS)
        else:
            spark.conf.set(_LEGACY_CHARSETS, previous)
    return spark.read.parquet(out_path)
