"""Readers and writers: raw Parquet tables, CSV files and warehouse targets."""

from mercato.sources.bronze import FILE_ORDER, read_bronze, read_table, with_file_order
from mercato.sources.csv import scan_csv, scan_csv_keep_empty, scan_csv_typed, sink_csv

__all__ = [
    "FILE_ORDER",
    "read_bronze",
    "read_table",
    "scan_csv",
    "scan_csv_keep_empty",
    "scan_csv_typed",
    "sink_csv",
    "with_file_order",
]
