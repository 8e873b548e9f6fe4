"""Incremental jobs: streaming feature maintenance, alerts and upserts."""
