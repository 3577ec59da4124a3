"""Files with headers of their own, and the yearly charges read from them. All content is made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from spindle.plans import availability, charge_files
from spindle.sources.delivered import files_set_aside, read_records, text_files
from spindle.sources.schemas import CHARGES

HEADER = ",".join(CHARGES.fieldNames())


def charge_line(year_costs: str, provider: str = "7", state: str = "KA", drg: str = "001 - A", discharges: str = "10") -> str:
    return f"{drg},{provider},N,S,C,{state},01234,KA - X,{discharges},{year_costs},$2.00,1"


def files(spark, *rows):
    return spark.createDataFrame(rows, "path string, content string")


def test_records_of_odd_files(spark):
    given = files(
        spark,
        ("a", '﻿B c ,x,"A"\r\n1,2," q"\r\n"1,\n""2""",,NA\r\n\r\n3\r\n'),
        ("b", "a,B_C\n" + '"' + "long " * 60_000 + '",""'),
        ("c", "a,x\n1,2\n"),
        ("d", ""),
        ("e", None),
        ("f", "A,b c"),
    )
    found = {}
    for r in read_records(given, ["a", "b_c"]).collect():
        found.setdefault(r.path, []).append(tuple(r)[1:])
    assert found == {
        "a": [(None, " q", "1"), (None, None, '1,\n"2"'), (None, None, "3")],
        "b": [(None, "long " * 60_000, None)],
        "c": [("b_c", None, None)],
        "d": [("a", None, None)],
        "e": [("a", None, None)],
    }
    assert read_records(given.limit(0), ["a"]).count() == 0


def test_charge_files_from_disk(spark, scratch):
    texts = {
        "charges/2011/ka.csv": f'{HEADER.upper().replace("_", " ")}\r\n{charge_line(chr(34) + "$1,200.50" + chr(34))}\r\n{charge_line("soon")}\r\n',
        "charges/2012/ka.csv": f"{HEADER}\n{charge_line('NA', provider='x1')}\n" + charge_line("7", discharges="") + "\n",
        "charges/offices.csv": "Provider State,City\nKA,Q\n",
    }
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", newline="") as out:
            out.write(text)
    got = charge_files.ingest_charge_files(text_files(spark, f"{scratch}/in"), f"{scratch}/out")
    assert got.columns[:2] == ["year", "drg_definition"] and got.columns[-4:] == ["total_discharges", "covered_charge", "total_payment", "medicare_payment"]
    rows = {(r.year, r.provider_id, r.total_discharges, r.covered_charge, r.provider_zip_code, r.medicare_payment) for r in got.collect()}
    one = Decimal("1.00")
    assert rows == {
        (2011, 7, 10, Decimal("1200.50"), "01234", one), (2011, 7, 10, None, "01234", one),
        (2012, None, 10, None, "01234", one), (2012, 7, None, Decimal("7.00"), "01234", one),
    }
    aside = files_set_aside(spark, f"{scratch}/out").collect()
    assert [(os.path.basename(r.path), r.missing) for r in aside] == [("offices.csv", "drg_definition")]
    assert dict(spark.read.parquet(f"{scratch}/out/unreadable").collect()) == {"covered_charge": 1, "total_payment": 0, "medicare_payment": 0}


def test_rise_compares_like_with_like(spark):
    """One hospital's diagnosis rises from 100 (30 discharges) to 150, another's stays at 50."""
    lines = {
        2011: [charge_line("90", discharges="20"), charge_line("120"), charge_line("50", drg="002 - B"), charge_line("9999", drg="003 - C")],
        2012: [charge_line("150", discharges="500"), charge_line("50", drg="002 - B"), charge_line("1", state="WE"), charge_line("8", discharges="0")],
        2014: [charge_line("900")],
    }
    given = files(spark, *((f"charges/{y}/x.csv", "\n".join([HEADER, *rows])) for y, rows in lines.items()))
    (row,) = charge_files.charge_rise_by_state(charge_files.charge_records(given)).collect()
    assert (row.provider_state, row.year, row.n_pairs) == ("KA", 2012, 2)
    assert (row.cost_before, row.cost_after) == (30 * 100 + 500, 30 * 150 + 500)
    assert row.rise == pytest.approx(5000 / 3500 - 1)


def test_calendar_files(spark, scratch):
    given = files(
        spark,
        ("calendar/a.csv", 'listing_id,date,available,price\n1,2017-01-03,t,"$1,250.00"\n2,2017-01-03,f,\nx,2017-1-3,T ,free\n'),
        ("calendar/b.csv", "Date,Listing ID,Minimum Nights,Price,Available\n2017-02-30,3,2,NA,t\n"),
        ("calendar/c.csv", "Date,Listing ID,Price\n2017-02-03,3,2\n"),
    )
    got = availability.ingest_calendar_files(given, f"{scratch}/out")
    day = dt.date(2017, 1, 3)
    assert {tuple(r) for r in got.collect()} == {(1, day, "t", Decimal("1250.00")), (2, day, "f", None), (None, None, "T ", None), (3, None, "t", None)}
    assert [tuple(r) for r in files_set_aside(spark, f"{scratch}/out").collect()] == [("calendar/c.csv", "available")]
    assert dict(spark.read.parquet(f"{scratch}/out/unreadable").collect()) == {"listing_id": 1, "cal_date": 2, "price_usd": 1}
