"""Tabular queries give the same rows as their DuckDB statements."""

import os

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from zonal import jobs
from zonal.plans.build import CityBuild
from zonal.plans.sql_statements import sql_statement

CASES = [
    ("silver_sales", "cleaned_sales"),
    ("silver_rents", "cleaned_rents"),
    ("silver_social_housing", "cleaned_social_housing"),
    ("silver_income", "cleaned_income"),
    ("silver_trees", "cleaned_trees"),
    ("silver_bike_stations", "city_bike_stations"),
    ("silver_crime", "crime_rates_by_year"),
    ("price_evolution", "median_price_by_year_and_district"),
    ("price_stats", "price_by_district_year_and_type"),
    ("price_median_by_zone", "median_price_by_district"),
    ("price_mean_by_year", "mean_price_by_year_district_11"),
    ("price_trend", "weighted_yearly_price"),
    ("price_year_detail", "flat_first_price_district_11_2023"),
    ("sales_summary", "sales_headline_figures"),
    ("sale_type_counts", "city_sale_types"),
    ("sales_cleaning_funnel", "sales_cleaning_steps"),
    ("rent_stats", "mean_rents_by_group"),
    ("rent_trend", "yearly_rent_district_11"),
    ("rent_year_detail", "rent_district_11_2024"),
    ("rents_summary", "median_rent_by_district"),
    ("price_by_rooms", "median_price_by_district_and_rooms"),
    ("rent_to_income", "rent_effort_by_district_and_year"),
    ("price_to_rent", "years_of_rent_by_district_and_year"),
    ("social_housing_share", "social_dwellings_per_area_and_sales"),
    ("gold_prices", "district_prices"),
    ("gold_rents", "latest_year_rents_by_district"),
    ("gold_social_housing", "social_dwellings_by_district"),
    ("gold_income", "block_income_medians_by_district"),
    ("facility_domain_counts", "city_facility_domains"),
    ("practitioner_profession_counts", "top_city_professions"),
    ("top_social_housing_districts", "top_social_housing_district_values"),
    ("poll_validation", "unusable_polls"),
    ("counter_hourly_traffic", "newest_hourly_counts"),
    ("no2_exposed_share", "residents_above_no2_limit"),
    ("whole_sale_prices", "prices_of_whole_sales"),
    ("price_by_station_distance", "median_price_by_station_distance"),
]

SILVER = {"silver_sales": "sales", "silver_rents": "rents", "silver_social_housing": "social_housing",
          "silver_income": "income", "silver_trees": "trees", "silver_bike_stations": "bike_stations",
          "silver_crime": "crime"}


def _query(spark, data_dir, name):
    if name in SILVER:  # the plan itself, without storing the table
        return CityBuild(spark, data_dir).silver(SILVER[name])
    return getattr(jobs, name)(spark, data_dir)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql_statement(spark, sf001, name, sql):
    df = _query(spark, sf001, name)
    names, expected = duckdb_rows(sf001, sql_statement(sql))
    assert df.columns == names
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql_statement_on_odd_rows(spark, name, sql):
    from tests.conftest import data_root

    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    df = _query(spark, odd, name)
    names, expected = duckdb_rows(odd, sql_statement(sql))
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("name,sql", [("silver_sales", "cleaned_sales"), ("silver_rents", "cleaned_rents"),
                                      ("silver_crime", "crime_rates_by_year")])
def test_stored_silver_tables_match_sql_statement(spark, sf001, name, sql):
    stored = getattr(jobs, name)(spark, sf001)  # written (year-partitioned where laid out) and read back
    names, expected = duckdb_rows(sf001, sql_statement(sql))
    assert stored.columns == names
    assert_same_rows(stored.collect(), expected)
