"""Landing CSV parsing, checked against Python's csv module on files the tests build."""

import csv
import datetime
import io

import pytest

from marquee.schema import LANDING_SCHEMA, RAW_COLUMNS
from marquee.sources import landing

HEADER = ",".join(RAW_COLUMNS)


def _files(spark, files):
    now = datetime.datetime(2025, 1, 1)
    rows = [(path, now, len(data), bytearray(data)) for path, data in files]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _record(values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerow(values)
    return buf.getvalue()


# Invented catalogue records for the tests.
GOOD_ROWS = [
    ["s1", "Movie", 'The "Quoted" Title', "Ann Lee", "A, B", "India", "September 25, 2021", "2021", "PG", "90 min",
     "Dramas, Comedies", "Line one\nline two, with a comma"],
    ["s2", "TV Show", "Vía", "", "", "", "", "", "", "", "", ""],
    ["s2", "TV Show", "Vía", "", "", "", "", "", "", "", "", ""],
    ["s3", "Movie", "  padded  ", "Bo Kim", "C", "Japan", "May 1, 2020", "2019", "R", "100 min", "Horror Movies", "é ü ß"],
]


def _good_file():
    return (HEADER + "\n" + "".join(_record(r) for r in GOOD_ROWS)).encode("utf-8")


def test_records_round_trip(spark):
    rows, rejected = landing.load_landing_csv(_files(spark, [("landing/a.csv", _good_file())]))
    assert rejected.count() == 0
    got = [tuple(r) for r in rows.orderBy("show_id", "title").collect()]
    expected = []
    for r in GOOD_ROWS:
        vals = [v if v != "" else None for v in r]
        vals[7] = int(vals[7]) if vals[7] is not None else None
        expected.append(tuple(vals))
    assert got == sorted(expected, key=lambda t: (t[0], t[2]))


def test_bom_and_crlf(spark):
    data = ("\ufeff" + HEADER + "\r\n" + "".join(_record(r).replace("\n", "\r\n", 1) for r in GOOD_ROWS[3:])).encode("utf-8")
    rows, rejected = landing.load_landing_csv(_files(spark, [("landing/b.csv", data)]))
    assert rejected.count() == 0
    assert [r.title for r in rows.collect()] == ["  padded  "]
    assert rows.first().description == "é ü ß"


def test_rejections(spark):
    missing_rating = ",".join(c for c in RAW_COLUMNS if c != "rating") + "\n" + _record(GOOD_ROWS[0][:8] + GOOD_ROWS[0][9:])
    bad_year = HEADER + "\n" + _record(GOOD_ROWS[0][:7] + ["abc"] + GOOD_ROWS[0][8:])
    extra = HEADER + ",source_note\n" + _record(GOOD_ROWS[0] + ["x"])
    files = [
        ("landing/ok.csv", _good_file()),
        ("landing/empty.csv", b""),
        ("landing/header_only.csv", (HEADER + "\n").encode()),
        ("landing/missing.csv", missing_rating.encode()),
        ("landing/bad_year.csv", bad_year.encode()),
        ("landing/extra.csv", extra.encode()),
        ("landing/cut.csv.partial", _good_file()[:200]),
        ("landing/open_quote.csv", (HEADER + '\ns9,Movie,"never closed\n').encode()),
        ("landing/inches.csv", (HEADER + '\ns9,Movie,The 5" Disk,,,,,,,,,\n').encode()),
    ]
    rows, rejected = landing.load_landing_csv(_files(spark, files))
    reasons = {r.path: r.reason for r in rejected.collect()}
    assert reasons == {
        "landing/empty.csv": "empty_file",
        "landing/missing.csv": "bad_header",
        "landing/bad_year.csv": "bad_release_year",
        "landing/extra.csv": "bad_header",
        "landing/cut.csv.partial": "not_csv_path",
        "landing/open_quote.csv": "bad_quotes",
        "landing/inches.csv": "bad_quotes",
    }
    assert rows.count() == len(GOOD_ROWS)

    audit = {r.file: (r.n_rows, r.ok) for r in landing.audit_landing_files(_files(spark, files)).collect()}
    assert audit["landing/empty.csv"] == (0, False)
    assert audit["landing/header_only.csv"] == (0, True)
    assert audit["landing/ok.csv"] == (len(GOOD_ROWS), True)
    assert audit["landing/open_quote.csv"][1] is False

    headers = landing.check_landing_headers(_files(spark, files))
    absent = {(r.path, r.column_name) for r in headers.collect() if not r.present}
    assert ("landing/missing.csv", "rating") in absent
    assert {c for p, c in absent if p == "landing/empty.csv"} == set(RAW_COLUMNS)
    assert not any(p == "landing/extra.csv" for p, _ in absent)


def test_matches_python_csv_on_landing_table(spark, data_dir):
    import duckdb

    from marquee.sources.tables import read_input

    base = f"{data_dir}/sf0.01"
    audit = {r.file: r for r in landing.audit_landing_files(read_input(spark, base, "landing_files")).collect()}
    con = duckdb.connect()
    for path, length, content in con.execute(f"SELECT path, length, content FROM '{base}/landing_files.parquet'").fetchall():
        text = content.decode("utf-8")
        text = text[1:] if text.startswith("\ufeff") else text
        try:
            records = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
            ok = length > 0
        except csv.Error:
            records, ok = None, False
        assert audit[path].ok == ok
        if records is not None:
            assert audit[path].n_rows == max(len(records) - 1, 0)


@pytest.mark.parametrize("n_fields", [1, 12, 40])
def test_long_quoted_fields_do_not_overflow(spark, n_fields):
    long_text = ('word, "quoted" ' * 2000).strip()
    record = _record(["s1", "Movie", "T", "", "", "", "", "2020", "", "", "", long_text])
    rows, rejected = landing.load_landing_csv(_files(spark, [("landing/long.csv", (HEADER + "\n" + record * n_fields).encode())]))
    assert rejected.count() == 0
    assert rows.count() == n_fields
    assert rows.first().description == long_text


def test_gate_fails_on_bad_csv_files(spark):
    files = [("landing/ok.csv", _good_file()), ("landing/cut.csv.partial", b"")]
    landing.gate_landing_files(_files(spark, files))
    with pytest.raises(landing.LandingCheckFailure):
        landing.gate_landing_files(_files(spark, files + [("landing/empty.csv", b"")]))


def test_folder_loader_matches_row_parser(spark, work_root):
    import os

    files = [
        ("ok.csv", _good_file()),
        ("sub/crlf.csv", ("\ufeff" + HEADER + "\r\n" + _record(GOOD_ROWS[3]).replace("\n", "\r\n")).encode()),
        ("empty.csv", b""),
        ("header_only.csv", (HEADER + "\n").encode()),
        ("missing.csv", (",".join(c for c in RAW_COLUMNS if c != "rating") + "\n" + _record(GOOD_ROWS[0][:8] + GOOD_ROWS[0][9:])).encode()),
        ("bad_year.csv", (HEADER + "\n" + _record(GOOD_ROWS[0][:7] + ["abc"] + GOOD_ROWS[0][8:])).encode()),
        ("short.csv", (HEADER + "\n" + _record(GOOD_ROWS[0][:11])).encode()),
        ("cut.csv.partial", _good_file()[:200]),
    ]
    folder = work_root.replace("file:", "") + "/landing"
    for name, data in files:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(data)
    rows_a, rej_a = landing.load_landing_folder(spark, folder)
    rows_b, rej_b = landing.load_landing_csv(landing.read_landing_folder(spark, folder))
    assert sorted(map(tuple, rows_a.collect()), key=str) == sorted(map(tuple, rows_b.collect()), key=str)
    def reasons(df):
        return {os.path.basename(r.path): r.reason for r in df.collect()}

    assert reasons(rej_a) == reasons(rej_b)
    assert reasons(rej_a)["short.csv"] == "bad_field_count"


def test_bad_bytes_reject_only_their_file(spark, tmp_path):
    # Deliberately corrupted: a letter cut in half, and a record cut inside quotes.
    half = _good_file() + "s9,Movie,Caf\u00e9".encode()[:-1]
    cut = (HEADER + "\n" + _record(GOOD_ROWS[0]) + 's9,Movie,"cut, here\nand on\nand on').encode()
    files = [("landing/ok.csv", _good_file()), ("landing/half.csv", half), ("landing/cut.csv", cut)]
    rows, rejected = landing.load_landing_csv(_files(spark, files))
    want = {"half.csv": "invalid_utf8", "cut.csv": "bad_quotes"}
    assert {r.path.split("/")[-1]: r.reason for r in rejected.collect()} == want
    assert rows.count() == len(GOOD_ROWS)
    audit = {r.file: (r.n_rows, r.ok) for r in landing.audit_landing_files(_files(spark, files)).collect()}
    assert audit["landing/cut.csv"] == (2, False) and audit["landing/half.csv"][1] is False

    for path, content in files:
        (tmp_path / f"with space {path.split('/')[-1]}").write_bytes(content)
    rows, rejected = landing.load_landing_folder(spark, str(tmp_path))
    assert {r.path.split("%20")[-1]: r.reason for r in rejected.collect()} == want
    assert rows.count() == len(GOOD_ROWS)
