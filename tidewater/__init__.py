"""tidewater: contract-driven ingestion and data quality on Spark.

Given a short column contract and dated folders of raw CSV files, tidewater
flags missing values, invalid keys and disallowed characters, scrubs null
placeholders, sets rejected rows aside, keeps an append-only history of
accepted rows and publishes Parquet snapshots holding the newest record per
key, with an audit of every load.  Every operator is a DataFrame function
built from Spark's own expressions.
"""

from tidewater.contract import ColumnSpec, Contract, ContractError, load_contract, parse_contract_lines

__all__ = ["ColumnSpec", "Contract", "ContractError", "load_contract", "parse_contract_lines"]
