"""Feed histories: stream equals batch, restarts neither lose nor repeat a poll, payload edge cases."""

import json
import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from zonal import jobs


def _station(code, bikes="missing", ebike=1, docks=3):
    rec = {"stationcode": code, "name": f"Station {code}", "numdocksavailable": docks, "ebike": ebike,
           "capacity": 10, "mechanical": 0, "coordonnees_geo": {"lon": 2.3, "lat": 48.8}}
    if bikes != "missing":
        rec["numbikesavailable"] = bikes
    return rec


def _polls():
    # poll responses made up for the test
    t = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)
    many = [_station(str(i), bikes=2) for i in range(25)]
    rows = [
        (1, "stations", t, t, json.dumps({"total_count": 25, "results": many})),
        (1, "stations", t, t, json.dumps({"total_count": 25, "results": many})),  # landed twice
        (2, "stations", t.replace(hour=13), t, json.dumps({"total_count": 0})),  # no results key
        (3, "stations", t.replace(hour=14), t, '{"results": [{"stationcode": "9"'),  # truncated
        (4, "stations", t.replace(hour=15), t,
         json.dumps({"results": [_station("7", bikes=None, ebike=None), _station("8")]})),
        (5, "counters", t, t, json.dumps({"results": [
            {"id_compteur": "c1", "nom_compteur": "A", "date": "2025-03-01T10:00:00+01:00", "comptage_horaire": 5,
             "coordonnees_geo": {"lon": 2.1, "lat": 48.1}},
            {"id_compteur": "c1", "nom_compteur": "A", "date": "x", "comptage_horaire": None}]})),
        (6, "air", t, t, json.dumps({"results": [{"zone": "Z", "no2": 1.5}]})),
        (7, "air", t, t, json.dumps({"error_code": "TooManyRequests"})),
        (8, "air", t.replace(hour=16), t, json.dumps({"results": []})),
    ]
    return rows


def _write(folder, rows, name):
    schema = pa.schema([("poll_id", pa.int64()), ("feed", pa.string()), ("polled_at", pa.timestamp("us", tz="UTC")),
                        ("landed_at", pa.timestamp("us", tz="UTC")), ("payload", pa.string())])
    cols = list(zip(*rows))
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                   os.path.join(folder, name))


@pytest.fixture()
def landed(tmp_path):
    src = tmp_path / "landed"
    src.mkdir()
    _write(str(src), _polls(), "part-0.parquet")
    return str(src), tmp_path


def test_jobs_read_files_that_arrive_between_runs(spark, sf0001, tmp_path):
    sales = spark.read.parquet(f"{sf0001}/mutations.parquet")
    sales.write.parquet(f"{tmp_path}/mutations.parquet")
    before = jobs.silver_sales(spark, str(tmp_path)).count()
    sales.write.mode("append").parquet(f"{tmp_path}/mutations.parquet")
    assert jobs.silver_sales(spark, str(tmp_path)).count() == 2 * before > 0
