"""Table statistics and the source catalogue against direct counts of the files."""

import duckdb

from zonal import jobs


def test_table_stats(spark, sf001):
    rows = jobs.table_stats(spark, sf001).collect()
    assert len(rows) == len(jobs.STAT_TABLES)
    con = duckdb.connect()
    for r in rows:
        n = con.execute(f"SELECT count(*) FROM '{sf001}/{r.table_name}.parquet'").fetchone()[0]
        assert r.nb_rows == n and r.stored_bytes > 0 and r.nb_columns > 0
    sizes = [r.stored_bytes for r in rows]
    assert sizes == sorted(sizes, reverse=True)
