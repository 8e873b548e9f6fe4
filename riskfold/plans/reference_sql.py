"""Reference SQL (DuckDB dialect) stating what each job returns.

The .sql files beside this module (and beside the streaming jobs) are independent, declarative restatements of
the jobs, written over views named after the source tables.  Tests run
them in DuckDB on the same Parquet files and compare with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIRS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


@cache
def sql_text(name: str) -> str:
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL named {name}")


def compose(name: str, **parts: str) -> str:
    """Fill ``{part}`` slots of a SQL file with other SQL texts or values."""
    text = sql_text(name)
    for key, value in parts.items():
        text = text.replace("{" + key + "}", value)
    return text


def bureau_loan_frame_sql() -> str:
    return compose(
        "bureau_loan_frame",
        bureau_features=sql_text("bureau_features"),
        bureau_balance_features=sql_text("bureau_balance_features"),
    )


def bureau_client_features_sql(recent_column: str = "BUREAU_DAYS_CREDIT_MOST_RECENT") -> str:
    return compose(
        "bureau_client_features", bureau_loan_frame=bureau_loan_frame_sql(), recent_column=recent_column
    )


def as_of_sql(name: str, source_table: str) -> str:
    """A point-in-time variant: the feature SQL of ``name`` over the rewound rows."""
    features = sql_text(name).replace(f"FROM {source_table}\n", "FROM rewound\n")
    body = features.split("\n", 1)[1]
    if body.lstrip().upper().startswith("WITH "):
        body = ", " + body.lstrip()[5:]
    else:
        body = "SELECT * FROM (" + body + ")"
    return compose(f"{name}_as_of", features=body)


def contract_outcomes_sql() -> str:
    """Outcomes of approved earlier loans, over the settlement of their repayments."""
    return sql_text("contract_outcomes").replace("({settlement})", f"({sql_text('installment_settlement')})")


def feature_matrix_sql() -> str:
    return compose(
        "feature_matrix",
        bureau_features=sql_text("bureau_features"),
        bureau_client_features=bureau_client_features_sql(),
        previous_application_features=sql_text("previous_application_features"),
        pos_cash_features=sql_text("pos_cash_features"),
        installments_features=sql_text("installments_features"),
    )


def at_cutoff_sql(query: str) -> str:
    """``query`` over outside credits and month rows as known a year back."""
    return compose("history_at_cutoff", query=query)
