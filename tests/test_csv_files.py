"""CSV exports: text comes back as it was, and rows that don't fit are set aside."""

from __future__ import annotations

import datetime as dt

import pytest

from clientele.sources.csv_files import load_csv, load_users

HEADER = "uid,reg_date,device,gender,country,age\n"


def folder(tmp_path, *files):
    for i, text in enumerate(files):
        (tmp_path / f"part-{i}.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_text_is_kept_and_bad_rows_are_set_aside(spark, tmp_path):
    # Made-up rows, some of them spoilt on purpose.
    path = folder(
        tmp_path,
        HEADER + '1,2018-03-25 02:30:00.123456,"a ""b"", c",, São Tomé ,20\n2,2018-01-01 00:00:00,"",M,"x\r\ny\nz",\n',
        HEADER + "3,2018-01-01 00:00:00,and,F,USA,unknown\n4,yesterday,and,F,USA,3\n",
        HEADER + "5,2018-01-01 00:00:00,and\n6,2018-01-01 00:00:00,a\\,F,USA,7\n", HEADER)
    out = tmp_path.parent / f"{tmp_path.name}-out"
    rows = {r.uid: tuple(r)[1:] for r in load_users(spark, path, str(out)).collect()}
    new_year = dt.datetime(2018, 1, 1)
    assert rows == {
        1: (dt.datetime(2018, 3, 25, 2, 30, 0, 123456), 'a "b", c', None, " São Tomé ", 20),
        2: (new_year, "", "M", "x\r\ny\nz", None), 6: (new_year, "a\\", "F", "USA", 7)}
    bad = {r.uid: r for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(bad) == {"3", "4", "5"} and bad["3"].age == "unknown" and bad["4"].reg_date == "yesterday"
    assert bad["5"].broken_row == "5,2018-01-01 00:00:00,and"


def test_another_header_is_an_error(spark, tmp_path):
    path = folder(tmp_path, "b,a\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        load_csv(spark, path, "a int, b int")[0].collect()
