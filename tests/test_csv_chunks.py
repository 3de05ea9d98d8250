"""CSV files parsed in chunks against the parser that reads a file at once; the files are made up for the test."""

import random

import pyarrow.parquet as pq
import pytest

from roadlake.operators.web import parse_first_table
from roadlake.sources.archives import parse_csv


def damaged_csv(seed: int) -> bytes:
    """Records with quoted line breaks, doubled and stray quotes, short and blank lines and every kind of line end."""
    rng = random.Random(seed)
    values = ["1", "", "NA", "x y", "Peña", '"a,b"', '"line\nbreak"', '"line\r\nbreak"', '"say ""hi"""', 'stray"quote', '""', '"\n\n,\n"', '"x"tail', "0" * 40]
    lines = ["A,B,C"] + [",".join(rng.choices(values, k=rng.choice([1, 3, 3, 3]))) for _ in range(300)]
    return ("ï»¿" if seed % 2 else "").encode("latin-1") + "".join(line + rng.choice(["\n", "\n", "\r\n", "\n\n"]) for line in lines).encode("latin-1")


def test_a_table_survives_unknown_sections():
    """Made up: sections that HTML doesn't know, within a table and unfinished at a page's end."""
    row = "<tr><td>{}</td><td>x</td></tr>"
    page = f"<table>{row.format(0)}<![bogus[ x ]]>{row.format(1)}<![if IE]>{row.format(2)}<![CDATA[ y ]]>{row.format(3)}</table><![open"
    assert [r[0] for r in parse_first_table(page)] == ["0", "1", "2", "3"]
