"""Streams over files that arrive in two waves, restarted on the same checkpoint between waves."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kurikat.operators.prepare import prepare_materials
from kurikat.operators.taxonomy import link_counts
from kurikat.streaming import incremental as S

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def material_rows(start, n, file, late=()):
    # Made up for the test: export lines, some exported days before earlier ones.
    rows = []
    for i in range(start, start + n):
        ts = T0 + dt.timedelta(hours=6 * i)
        if i in late:
            ts -= dt.timedelta(days=3)
        rows.append(
            dict(
                row_id=i,
                export_file=file,
                exported_at=ts,
                resource_title=f"Úloha {i % 3}" if i % 5 else None,
                description="zlomky a delenie" if i % 2 else "čítanie",
                subject="Matematika" if i % 2 else "SJL",
                cyklus="['1', '2']" if i % 3 else "3",
                keywords="a, b",
                standard="['A', 'B', 'A']" if i % 4 else "C, D",
                link=None if i % 3 else " NaN ",
                resource_type="video",
            )
        )
    return pd.DataFrame(rows)


def write_file(folder, name, pdf, minute):
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us", allow_truncated_timestamps=True)
    os.utime(path, (1_700_000_000 + minute * 60,) * 2)


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="kurikat-stream-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    return src, os.path.join(base, "out"), os.path.join(base, "ckpt")


def both_waves(src):
    write_file(src, "m1.parquet", material_rows(0, 12, "m1.csv", late={7}), 1)
    first = material_rows(0, 12, "m1.csv", late={7})
    second = material_rows(12, 10, "m2.csv", late={15, 16})
    return first, second


def test_prepare_stream_restart(spark, folders):
    src, out, ckpt = folders
    first, second = both_waves(src)
    assert S.prepare_materials_stream(spark, src, out, ckpt).count() == 12
    write_file(src, "m2.parquet", second, 2)
    got = S.prepare_materials_stream(spark, src, out, ckpt)
    whole = spark.createDataFrame(pd.concat([first, second]))
    expected = prepare_materials(whole)
    assert sorted(got.collect()) == sorted(expected.collect())
    # A run with nothing new changes nothing.
    assert S.prepare_materials_stream(spark, src, out, ckpt).count() == 22


def test_link_counts_stream_restart(spark, folders):
    src, out, ckpt = folders
    first, second = both_waves(src)
    S.link_counts_stream(spark, src, out, ckpt)
    write_file(src, "m2.parquet", second, 2)
    got = {r.id: r.material_count for r in S.link_counts_stream(spark, src, out, ckpt).collect()}
    whole = prepare_materials(spark.createDataFrame(pd.concat([first, second])))
    assert got == {r.id: r.material_count for r in link_counts(whole).collect()}
    again = {r.id: r.material_count for r in S.link_counts_stream(spark, src, out, ckpt).collect()}
    assert again == got


def test_prepare_stream_takes_long_lists(spark, folders):
    src, out, ckpt = folders
    # Made up for the test: lines that each list 20,000 standards.
    ids = [f"MAT-{i}" for i in range(20_000)]
    write_file(src, "m1.parquet", material_rows(0, 4, "m1.csv").assign(standard=str(ids)), 1)
    assert [r._standard_ids for r in S.prepare_materials_stream(spark, src, out, ckpt).collect()] == [ids] * 4


def test_usage_stream_reads_only_the_links(spark, folders):
    src, out, ckpt = folders
    # Made up for the test: a file whose subjects are numbers, which cannot be read as text.
    write_file(src, "m1.parquet", material_rows(1, 3, "m1.csv").assign(subject=7), 1)
    standards = spark.createDataFrame([("A",)], "id string")
    assert S.standard_usage_stream(spark, src, standards, out, ckpt).first().material_count == 6


def test_usage_stream(spark, folders):
    src, out, ckpt = folders
    first, second = both_waves(src)
    write_file(src, "m2.parquet", second, 2)
    standards = spark.createDataFrame([(1, "A"), (2, "C"), (3, "Z"), (4, None)], "row_id long, id string")
    got = {r.id: r.material_count for r in S.standard_usage_stream(spark, src, standards, out, ckpt).collect()}
    whole = pd.concat([first, second])
    a = sum(2 for i in whole.row_id if i % 4)
    c = sum(1 for i in whole.row_id if not i % 4)
    assert got == {"A": a, "C": c, "Z": 0}


def test_export_arrivals(spark, folders):
    src, out, ckpt = folders
    first, second = both_waves(src)
    S.export_arrivals_daily(spark, src, out, ckpt)
    write_file(src, "m2.parquet", second, 2)
    got = {(r.day, r.export_file): (r.lines, r.late_lines) for r in S.export_arrivals_daily(spark, src, out, ckpt).collect()}
    whole = pd.concat([first, second]).sort_values("row_id")
    expected: dict = {}
    running = None
    for r in whole.itertuples():
        late = running is not None and r.exported_at < running
        running = r.exported_at if running is None else max(running, r.exported_at)
        key = (r.exported_at.date(), r.export_file)
        lines, lates = expected.get(key, (0, 0))
        expected[key] = (lines + 1, lates + int(late))
    assert got == expected


def test_arrivals_keep_no_state_and_the_first_delivery_of_a_line(spark, folders):
    src, out, ckpt = folders
    write_file(src, "m1.parquet", material_rows(0, 6, "m1.csv"), 1)
    S.export_arrivals_daily(spark, src, out, ckpt)
    write_file(src, "m2.parquet", material_rows(0, 6, "m2.csv"), 2)
    got = S.export_arrivals_daily(spark, src, out, ckpt).collect()
    assert {r.export_file for r in got} == {"m1.csv"} and sum(r.lines for r in got) == 6
    assert not os.path.exists(f"{ckpt}/state")


def test_streams_count_redelivered_rows_once_and_read_old_files(spark, folders):
    src, out, _ = folders
    base = os.path.dirname(src)
    ids = spark.createDataFrame([("A",), ("C",), ("Z",)], "id string")
    streams = {
        "prepared": lambda o, c: S.prepare_materials_stream(spark, src, o, c),
        "links": lambda o, c: S.link_counts_stream(spark, src, o, c),
        "usage": lambda o, c: S.standard_usage_stream(spark, src, ids, o, c),
        "arrivals": lambda o, c: S.export_arrivals_daily(spark, src, o, c),
    }
    first, second = material_rows(12, 12, "m2.csv", late={15}), material_rows(0, 12, "m1.csv", late={7})

    def results(run):
        return {name: sorted(map(str, stream(f"{base}/{run}-{name}", f"{base}/{run}-{name}-ckpt").collect())) for name, stream in streams.items()}

    write_file(src, "a.parquet", first, 60 * 24 * 30)
    results("restarted")
    write_file(src, "b.parquet", first, 60 * 24 * 30 + 1)
    write_file(src, "c.parquet", second, 1)
    got = results("restarted")
    src = os.path.join(base, "whole")
    os.makedirs(src)
    write_file(src, "all.parquet", pd.concat([second, first]), 1)
    assert got == results("whole")
    assert len(got["prepared"]) == 24


def test_demand_counts_redelivered_requests_once(spark, folders):
    src, out, ckpt = folders
    write_file(src, "r1.parquet", request_rows(0, 60), 60 * 24 * 30)
    S.search_demand_daily(spark, src, out, ckpt)
    write_file(src, "r2.parquet", request_rows(0, 60), 60 * 24 * 30 + 1)
    write_file(src, "r3.parquet", request_rows(60, 5), 1)
    assert sum(r.requests for r in S.search_demand_daily(spark, src, out, ckpt).collect()) == 65


def request_rows(start, n, late=()):
    # Made up for the test: logged requests, two of them arriving late.
    rows = []
    for i in range(start, start + n):
        ts = T0 + dt.timedelta(hours=5 * i)
        if i in late:
            ts -= dt.timedelta(days=2)
        rows.append(
            dict(
                request_id=i,
                requested_at=ts,
                query=["ÚLOHA", "uloha", None, "zlomky", "%"][i % 5],
                subject=["Matematika", None, ""][i % 3],
                cycle=[None, "2"][i % 2],
                standard_id="A" if i % 7 == 0 else None,
                page=1 + i % 2,
                page_size=12,
            )
        )
    return pd.DataFrame(rows).astype({"page": "int32", "page_size": "int32"})


def test_demand_days_complete_once(spark, folders):
    src, out, ckpt = folders
    # Made up for the test: requests over a month, some arriving up to two days late.
    def wave(start, n):
        rows = request_rows(start, n, late={i for i in range(start, start + n) if i % 9 == 0})
        rows["requested_at"] = [T0 + dt.timedelta(hours=7 * i) - dt.timedelta(days=2 if i % 9 == 0 else 0) for i in rows.request_id]
        return rows

    first, second = wave(0, 60), wave(60, 60)
    write_file(src, "r1.parquet", first, 1)
    S.search_demand_daily(spark, src, out, ckpt)
    write_file(src, "r2.parquet", second, 2)
    got = {(r.day, r.query_norm): (r.requests, r.first_request_id) for r in S.search_demand_daily(spark, src, out, ckpt).collect()}
    from kurikat.functions.text import fold_query

    expected: dict = {}
    for r in pd.concat([first, second]).itertuples():
        key = (r.requested_at.date(), fold_query(r.query))
        n, low = expected.get(key, (0, None))
        expected[key] = (n + 1, r.request_id if low is None else min(low, r.request_id))
    assert got == expected
    complete = spark.read.parquet(os.path.join(out, "complete")).collect()
    assert complete, "closed days are emitted by the stream itself"
    assert len({(r.day, r.query_norm) for r in complete}) == len(complete)


def test_saved_search_alerts(spark, folders):
    src, out, ckpt = folders
    first, second = both_waves(src)
    # Made up for the test: saved queries, with a blank one and a repeat.
    facets = [("subject", "string"), ("cycle", "string"), ("standard_id", "string"), ("page", "int"), ("page_size", "int")]
    requests = spark.createDataFrame(
        [(1, "ÚLOHA"), (2, "zlomky"), (3, "   "), (4, "uloha"), (5, None), (6, "nič také")], "request_id long, query string"
    ).select("request_id", "query", *[F.lit(None).cast(t).alias(c) for c, t in facets])
    empty = tempfile.mkdtemp()
    assert S.saved_search_alerts(spark, empty, requests, f"{empty}-alerts", f"{empty}-checkpoint").count() == 0
    S.saved_search_alerts(spark, src, requests, out, ckpt)
    write_file(src, "m2.parquet", second, 2)
    got = {(r.query_norm, r.row_id) for r in S.saved_search_alerts(spark, src, requests, out, ckpt).collect()}
    from kurikat.functions.text import fold_query, fold_text

    saved = {fold_query(q) for q in ["ÚLOHA", "zlomky", "uloha", "nič také"]}
    expected = set()
    for r in pd.concat([first, second]).itertuples():
        text = fold_text((r.resource_title or "") + " " + (r.description or ""))
        expected |= {(q, r.row_id) for q in saved if q in text}
    assert got == expected


@pytest.mark.parametrize("name", ["alerts", "arrivals", "links", "prepared", "usage"])
def test_waiting_files_are_taken_together(spark, folders, name):
    src, out, ckpt = folders
    for i in range(4):
        write_file(src, f"m{i}.parquet", material_rows(5 * i, 5, f"m{i}.csv"), i)
    ids = spark.createDataFrame([("A",)], "id string")
    searches = spark.createDataFrame([(1, "title", None, None, None, 1, 12)], "request_id long, query string, subject string, cycle string, standard_id string, page int, page_size int")
    {
        "alerts": lambda: S.saved_search_alerts(spark, src, searches, out, ckpt),
        "arrivals": lambda: S.export_arrivals_daily(spark, src, out, ckpt),
        "links": lambda: S.link_counts_stream(spark, src, out, ckpt),
        "prepared": lambda: S.prepare_materials_stream(spark, src, out, ckpt),
        "usage": lambda: S.standard_usage_stream(spark, src, ids, out, ckpt),
    }[name]()
    batches = [json.loads(line) for p in os.listdir(f"{ckpt}/sources/0") if p.isdigit() for line in open(f"{ckpt}/sources/0/{p}") if line[0] == "{"]
    assert len(batches) == 4 and len({b["batchId"] for b in batches}) == 1
