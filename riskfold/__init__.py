"""riskfold: credit-risk feature engineering on Spark.

Turns relational loan histories (outside credits and their monthly
statuses, earlier applications, point-of-sale/cash snapshots and
installment payments) into per-loan and per-client feature tables, and
profiles the same data.  Every job is a DataFrame plan of built-in Spark
expressions, so it scales with the cluster.
"""

__version__ = "0.1.0"
