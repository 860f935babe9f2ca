"""Readers: positional CSV scans, dated batch folders, landed tables, generations."""

from tidewater.sources.files import (
    batch_date_for,
    batch_folder,
    read_folder,
    read_table,
    scan_batch_folders,
    scan_contract_csv,
    scan_dated_batch,
)
from tidewater.sources.generations import Generations

__all__ = [
    "Generations",
    "batch_date_for",
    "batch_folder",
    "read_folder",
    "read_table",
    "scan_batch_folders",
    "scan_contract_csv",
    "scan_dated_batch",
]
