"""Quotes in logger files: only one at the start of a field encloses anything."""

import csv
import time

import pytest

from sensorlake.plans import logs

# Made up for the test: cells and names with inches, quotes, commas and line breaks.
TEXTS = [
    ['t,2" valve,x', '1,5",6'],
    ['a,"b,c",d', '"x ""y"" z",1'],
    ['a,"b', 'c",d', "e,f"],
    ['a,"b,5"" ', 'x"",",c', "1,2"],
    ['"a"b,c', 'd"e"f,"",g'],
    ['a"', '"b', 'c,"', '",d', "e"],
    ['"a', 'b"",', '"",c",d', 'x,"y"'],
]


def _parsed(spark, files):
    rows = [(f"f{k}", None, "", n, line) for k, lines in enumerate(files) for n, line in enumerate(lines, start=1)]
    lines = spark.createDataFrame(rows, "source_file string, source_zip string, _zip string, line_no int, line string")
    out = {}
    for r in sorted(logs.records(lines).collect(), key=lambda r: (r.source_file, r.rec_no)):
        out.setdefault(r.source_file, []).append(list(r.cells))
    return [out[f"f{k}"] for k in range(len(files))]


def test_records_match_a_csv_reader(spark):
    want = [list(csv.reader("\n".join(lines).splitlines(keepends=True))) for lines in TEXTS]
    assert _parsed(spark, TEXTS) == want


@pytest.mark.parametrize("cell", ['5"', '"5'])
def test_a_stray_quote_costs_no_more_than_the_file(spark, cell):
    lines = [",".join(["1.5"] * 20)] * 7200
    lines[5] = f"{cell}," + lines[5]
    start = time.monotonic()
    (records,) = _parsed(spark, [lines])
    assert len(records) == (7200 if cell == '5"' else 6)
    assert time.monotonic() - start < 30
