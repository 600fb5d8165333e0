"""Runnable jobs: each reads named Parquet tables from a data folder."""
