"""Importing CSV exports: exact values from made-up files, and every damaged record set aside once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from settlewise.plans.pipelines import import_csv_orders
from settlewise.sources.csv_exports import read_csv_export
from settlewise.sources.schemas import VOUCHER_ORDER

HEADER = ",".join(VOUCHER_ORDER.names)


def record(order_id, reason="", pay_time="2026-01-01T10:00:00.000000", loaded="2026-01-02T00:00:00.123456Z"):
    end = f",{loaded}" if loaded else ""
    return f"{order_id},1,10,7,Search,merchant_self,,12.00,10.00,1,,,10.00,{pay_time},0,,,1,2026-01-01T12:00:00.000000,10.00,{reason}{end}"


def test_values_survive_and_damaged_records_are_set_aside(spark, workdir):
    texts = {1: "", 2: '""', 3: '"a ""b"", c"', 4: '"two\nlines\r\nhere"', 5: "  blanks ", 6: "back\\slash\\", 7: '"\\"'}
    files = {"a.csv": [record(i, x) for i, x in texts.items()],
             "b.csv": [record(8, '"x\ny"', pay_time="n/a"), record(1, loaded=None), record(9) + ",more", record(1, "newer", loaded="2026-01-03T00:00:00.000000Z")]}
    for name, records in files.items():
        with open(f"{workdir}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("\n".join([HEADER, *records]) + "\n")
    intact, damaged = read_csv_export(spark, f"{workdir}/*.csv", "voucher_order", f"{workdir}/parsed")
    found = {(r.order_id, r.refund_reason) for r in intact.collect()}
    assert found == {(1, None), (2, ""), (3, 'a "b", c'), (4, "two\nlines\r\nhere"), (5, "  blanks "), (6, "back\\slash\\"), (7, "\\"), (1, "newer")}
    faults = {(r.order_id, r.fault) for r in damaged.collect()}
    assert faults == {(8, "unreadable: pay_time"), (1, "wrong number of fields"), (9, "wrong number of fields")}

    rows = {r.order_id: r for r in import_csv_orders(spark, f"{workdir}/*.csv", f"{workdir}/loaded").collect()}
    assert (rows[1].records, rows[1].damaged, rows[1].refund_reason, rows[1].channel) == (3, 1, "newer", "search")
    assert tuple(rows[8])[1:] == (1, 1, *[None] * 6)
    assert (rows[2].user_pay, rows[2].created_at) == (D("10.00"), dt.datetime(2026, 1, 2, 0, 0, 0, 123456))
