"""Runnable jobs: one function of (spark, tables_dir) per report or job."""
