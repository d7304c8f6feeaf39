"""The command line lists every job and runs one."""

from zonal.__main__ import available_jobs, main


def test_jobs_are_listed():
    names = available_jobs()
    assert "zone_summary" in names and "full_refresh" in names and "_history" not in names
    assert len(names) >= 80


def test_runs_a_job_into_a_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    main(["price_mean_by_year", sf0001, "--output", out])
    assert spark.read.parquet(out).columns == ["annee", "nb_transactions", "prix_m2_moyen"]
