"""CSV exports load without losing or changing a value, or not at all."""

from __future__ import annotations

import csv

import pytest

from basketlens.sources import MissingColumnError, read_source
from basketlens.sources import schemas as S

# Made-up texts that are awkward to quote.
AWKWARD = ["two\nlines", "\r\nwindows\r\n", ' "quoted", twice ""', "back\\slash\\", "\ttab ", "   ", "naïve ☕ \U0001F600", "5\" disc", "a,b", "'"]


def write(folder, table, header, rows):
    with open(folder / f"{table}.csv", "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator="\n")
        out.writerow(header)
        out.writerows(rows)


def test_every_text_survives_in_any_column_order(spark, tmp_path):
    values = {"string": None, "double": 1.25, "int": 3, "bigint": 7, "timestamp_ntz": "2024-03-10 02:30:00.000123"}
    for table in S.SOURCE_TABLES:
        fields = S.SCHEMAS[table].fields[::-1]
        rows = [[text if f.dataType.simpleString() == "string" else values[f.dataType.simpleString()] for f in fields]
                for text in AWKWARD]
        write(tmp_path, table, [f.name for f in fields], [*rows, [""] * len(fields)])
        found = read_source(spark, str(tmp_path), table, "csv")
        assert {f.name: f.dataType for f in found.schema} == {f.name: f.dataType for f in fields}
        texts = [f.name for f in fields if f.dataType.simpleString() == "string"]
        got = [[row[name] for name in texts] for row in found.collect()]
        assert got == [[text] * len(texts) for text in AWKWARD] + [[None] * len(texts)]


@pytest.mark.parametrize("row", [["P1", "Cup"], ["P1", "Cup", "Toys", "Acme", "1", "4", "2024-01-01", "more"],
                                 ["P1", "Cup", "Toys", "Acme", "cheap", "4", "2024-01-01"],
                                 ["P1", "Cup", "Toys", "Acme", "1", "4", "yesterday"]])
def test_malformed_records_are_errors(spark, tmp_path, row):
    names = S.SCHEMAS[S.PRODUCTS].fieldNames()
    write(tmp_path, S.PRODUCTS, names, [["P0", "Cup", "Toys", "Acme", "1", "4", "2024-01-01"], row])
    with pytest.raises(Exception):
        read_source(spark, str(tmp_path), S.PRODUCTS, "csv").collect()


def test_a_missing_column_is_an_error(spark, tmp_path):
    write(tmp_path, S.USERS, ["full_name"], [["A"]])
    with pytest.raises(MissingColumnError):
        read_source(spark, str(tmp_path), S.USERS, "csv")
