"""Command line: run the feature build, one feature table or the scores.

    python -m riskfold build  --source /data/credit --out /data/features
    python -m riskfold table  --source /data/credit --out /data/x --name installments_features
    python -m riskfold scores --source /data/credit --out /data/scores

On a cluster, ship the package (``--py-files``) and submit
``riskfold/__main__.py`` with the same arguments.
"""

from __future__ import annotations

import argparse

from riskfold.plans import build, features
from riskfold.session import build_session

TABLE_JOBS = {
    "bureau_features": features.build_bureau_features,
    "bureau_balance_features": features.build_bureau_balance_features,
    "bureau_client_features": features.build_bureau_client_features,
    "previous_application_features": features.build_previous_application_features,
    "pos_cash_features": features.build_pos_cash_features,
    "installments_features": features.build_installments_features,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskfold", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["build", "table", "scores"])
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet source tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--name", choices=sorted(TABLE_JOBS), help="feature table for the 'table' command")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "build":
        build.credit_feature_build(spark, args.source, args.out).show(truncate=False)
    elif args.command == "table":
        if not args.name:
            parser.error("--name is required for 'table'")
        print(TABLE_JOBS[args.name](spark, args.source, args.out).count(), "rows written to", args.out)
    else:
        print(build.default_risk_scores(spark, args.source, args.out).count(), "scores written to", args.out)


if __name__ == "__main__":
    main()
