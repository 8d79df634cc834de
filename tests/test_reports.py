"""Reports that end-to-end jobs write alongside their results."""

from pytest import approx

from tallyhouse.plans import (
    cancellation,
    cancellation_sql,
    listings,
    listings_sql,
    sales,
    sales_sql,
)
from tallyhouse.sources.outputs import OutputFolder
from tests.support import assert_same_rows, collect_rows, run_sql


def read_report_rows(output, name):
    return [tuple(row.values()) for row in output.read_report(name)]


def test_sales_dashboard_writes_latest_month_and_kpi_reports(spark, odd_dir, tmp_path):
    output = OutputFolder(spark, tmp_path)
    month, *metrics = max(collect_rows(sales.sales_dashboard(spark, odd_dir, tmp_path)))
    assert read_report_rows(output, "latest_month") == [approx((str(month), *metrics))]
    kpis = run_sql(sales_sql.SALES_KPIS, odd_dir)
    assert_same_rows(read_report_rows(output, "sales_kpis"), collect_rows(kpis))


def test_explore_listings_writes_all_chart_data(spark, odd_dir, tmp_path):
    output = OutputFolder(spark, tmp_path)
    listings.explore_listings(spark, odd_dir, tmp_path)
    chart_queries = {
        "rent_histogram": listings_sql.RENT_HISTOGRAM,
        "rent_density_curve": listings_sql.RENT_DENSITY_CURVE,
        "area_rent_grid": listings_sql.AREA_RENT_GRID,
        "listing_correlations": listings_sql.LISTING_CORRELATIONS,
    }
    for name, sql in chart_queries.items():
        assert_same_rows(
            read_report_rows(output, name), collect_rows(run_sql(sql, odd_dir))
        )
    rent_by_city = run_sql(listings_sql.RENT_BY_CITY, odd_dir)
    assert_same_rows(output.read_table("rent_by_city"), collect_rows(rent_by_city))
    assert len(output.read_report("listing_columns")) == 14


def test_cancellation_prep_reports_nulls_before_and_after_imputation(
    spark, odd_dir, tmp_path
):
    cancellation.prepare_cancellation_table(spark, odd_dir, tmp_path)
    null_counts = read_report_rows(
        OutputFolder(spark, tmp_path), "cancellation_missing_values"
    )
    expected = collect_rows(run_sql(cancellation_sql.IMPUTATION_REPORT, odd_dir))
    assert {(name, before, after) for name, *_, before, after in expected} <= set(
        null_counts
    )
