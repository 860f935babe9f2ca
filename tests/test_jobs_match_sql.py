"""Every job over the landed tables against plain SQL computing the same result."""

import pytest

from conftest import data_dir
from helpers import duck
from tidewater.plans import airport


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_approx_keys_within_five_percent(spark, sf):
    folder = data_dir(sf)
    got = airport.airport_distinct_keys_approx(spark, folder).collect()[0]["approx_keys"]
    exact = duck(folder).execute(
        f"""SELECT count(DISTINCT coalesce(trim(airport_id, ' '), '')) FROM airport_batches
            WHERE {airport._q.first_bad_char('name', 'city')} = ''"""
    ).fetchone()[0]
    assert abs(got - exact) <= 0.05 * exact


def _python_plane_rows(folder, header=True):
    """Brute force: Python's csv module over every stored line."""
    import csv

    import pyarrow.parquet as pq

    out, ragged = [], []
    for r in pq.read_table(f"{folder}/plane_lines.parquet").to_pylist():
        line = r["line"]
        if r["line_no"] == 1:
            if header:
                continue
            line = line.lstrip("\ufeff")
        if line.strip(" \t") == "":
            continue
        fields = next(csv.reader([line]))
        vals = [f if f != "" else None for f in fields] + [None, None, None]
        out.append(tuple(vals[:3]))
        if header and len(fields) != 3:
            ragged.append((r["file_name"], r["line_no"], len(fields), r["line"]))
    return out, ragged
