"""Small helpers for building inputs and comparing results in tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def frame(spark: SparkSession, ddl: str, text: str) -> DataFrame:
    """Build a DataFrame from comma-separated rows; NULL means null."""
    fields = [f.strip().split(" ") for f in ddl.split(",")]
    rows = []
    for line in text.strip().splitlines():
        values = []
        for (name, typ), raw in zip(fields, line.split(",")):
            raw = raw.strip()
            if raw == "NULL":
                values.append(None)
            elif raw == "NaN":
                values.append(float("nan"))
            elif typ in ("bigint", "int"):
                values.append(int(raw))
            elif typ == "double":
                values.append(float(raw))
            else:
                values.append(raw)
        rows.append(tuple(values))
    return spark.createDataFrame(rows, ddl)


def rounded(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v + 1e-9, 6) + 0.0
    return v


def rows_of(df: DataFrame, key: str | list[str]) -> list[tuple]:
    keys = [key] if isinstance(key, str) else key
    return [tuple(rounded(x) for x in r) for r in df.orderBy(*keys).collect()]


def expected(text: str) -> list[tuple]:
    out = []
    for line in text.strip().splitlines():
        vals = []
        for raw in line.split(","):
            raw = raw.strip()
            if raw == "NULL":
                vals.append(None)
            else:
                x = float(raw)
                vals.append(rounded(x) if "." in raw else int(x))
        out.append(tuple(vals))
    return out


def assert_rows_close(actual: list[tuple], wanted: list[tuple], tol: float = 1e-6) -> None:
    assert len(actual) == len(wanted), (actual, wanted)
    for a, w in zip(actual, wanted):
        assert len(a) == len(w), (a, w)
        for x, y in zip(a, w):
            if x is None or y is None:
                assert x is None and y is None, (a, w)
            elif isinstance(x, str) or isinstance(y, str):
                assert x == y, (a, w)
            else:
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (a, w)


SOURCE_VIEWS = (
    "application",
    "bureau",
    "bureau_balance",
    "bureau_snapshots",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "column_dictionary",
)


def duckdb_rows(sql: str, data_dir: str, key: str | list[str]) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB over views of the Parquet tables in data_dir."""
    import duckdb

    keys = [key] if isinstance(key, str) else key
    con = duckdb.connect()
    for t in SOURCE_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    order = ", ".join(f'"{k}" NULLS FIRST' for k in keys)
    rows = con.sql(f"SELECT * FROM ({sql}) ORDER BY {order}").fetchall()
    return cols, [tuple(rounded(x) for x in r) for r in rows]


def spark_rows(df: DataFrame, key: str | list[str]) -> tuple[list[str], list[tuple]]:
    keys = [key] if isinstance(key, str) else key
    from pyspark.sql import functions as F

    rows = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).collect()
    return df.columns, [tuple(rounded(x) for x in r) for r in rows]
