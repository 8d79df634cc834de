"""Test chart tables, baselines and the win-back list against NumPy or hand-computed results."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators.listings import MONEY_COLUMNS, NUMERIC_COLUMNS
from tallyhouse.plans import customers, listings, rent
from tests.support import assert_same_rows, collect_column, collect_rows, write_tables


@pytest.fixture(scope="module")
def homes():
    rng = np.random.default_rng(3)
    homes = pd.DataFrame({name: rng.integers(0, 9, 400) for name in NUMERIC_COLUMNS})
    area = rng.uniform(20, 200, 400)
    city = rng.choice(["a", "b", "c"], 400)
    return homes.assign(
        area=area, rent_amount=area * rng.lognormal(3, 0.3, 400), city=city
    )


@pytest.fixture(scope="module")
def folder(spark, homes, tmp_path_factory):
    raw_pdf = homes.astype(dict.fromkeys(MONEY_COLUMNS, str))
    return write_tables(
        tmp_path_factory.mktemp("homes"), listings=raw_pdf.to_dict("records")
    )


def test_histogram(spark, folder, homes):
    counts, edges = np.histogram(homes.rent_amount, 50)
    expected = zip(
        range(50), edges.tolist(), edges[1:].tolist(), counts.tolist(), strict=False
    )
    assert_same_rows(listings.rent_histogram(spark, folder), expected)


def test_density_curve(spark, folder, homes):
    rents = homes.rent_amount.to_numpy()
    bandwidth = rents.std(ddof=1) * len(rents) ** -0.2
    distances = (
        np.linspace(rents.min(), rents.max(), 200)[:, None] - rents
    ) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    curve_df = listings.rent_density_curve(spark, folder)
    assert collect_column(curve_df, "density", "point_number") == pytest.approx(
        expected
    )


def test_area_rent_grid(spark, folder, homes):
    counts, area_edges, rent_edges = np.histogram2d(homes.area, homes.rent_amount, 50)
    nonempty_bins = np.argwhere(counts).tolist()
    expected = [
        (a, r, area_edges[a], rent_edges[r], int(counts[a, r]))
        for a, r in nonempty_bins
    ]
    assert_same_rows(listings.area_rent_grid(spark, folder), expected)


def test_correlations(spark, folder, homes):
    pairs = homes[list(NUMERIC_COLUMNS)].corr().stack()
    expected = [(*pair, len(homes), correlation) for pair, correlation in pairs.items()]
    assert_same_rows(listings.listing_correlations(spark, folder), expected)


def test_baseline_errors(spark, folder, homes):
    def compute_error_metrics(degree):
        residuals = np.concatenate(
            [
                np.polyval(np.polyfit(city.area, city.rent_amount, degree), city.area)
                - city.rent_amount
                for _, city in homes.groupby("city")
            ]
        )
        mse = (residuals**2).mean()
        return (
            len(homes),
            abs(residuals).mean(),
            mse,
            1 - mse / homes.rent_amount.var(ddof=0),
        )

    expected = [
        ("city_mean", *compute_error_metrics(0)),
        ("city_line", *compute_error_metrics(1)),
    ]
    assert_same_rows(rent.rent_baseline_errors(spark, folder), expected)


def test_winback_list_includes_customers_inactive_over_90_days(spark, tmp_path):
    # Synthetic customers. Customer 9 does not exist, so that order does not set the latest order date.
    order_values = [
        (9, "31/12/2024", "1"),
        (1, "01/06/2024", "500"),
        (2, "03/03/2024", "400"),
        (3, "02/03/2024", "30"),
        (4, "01/01/2024", "20"),
        (4, "02/01/2024", "25"),
        (5, None, "30"),
    ]
    columns = ("id", "customer", "createdat", "totalamount")
    orders = [
        dict(zip(columns, (n, *order), strict=True))
        for n, order in enumerate(order_values)
    ]
    customer_rows = [{"id": n, "name": f"C{n}"} for n in range(1, 7)]
    data_dir = write_tables(tmp_path, order_rows=orders, customer_rows=customer_rows)
    assert collect_rows(
        customers.winback_contacts(spark, data_dir).drop("phone", "email")
    ) == [
        (1, 4, 151, 2, 45.0, "C4"),
        (2, 3, 91, 1, 30.0, "C3"),
        (3, 5, 9999, 1, 30.0, "C5"),
    ]
