"""DuckDB SQL equivalents of the listing jobs."""

from itertools import product

from tallyhouse.operators.listings import MONEY_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from tallyhouse.plans.orders_sql import number_sql

_STRIPPED = ", ".join(
    rf"regexp_replace({c}, '[R$,\s\pZ]', '', 'g') AS {c}" for c in MONEY_COLUMNS
)
_PARSED = ", ".join(f"{number_sql(c)} AS {c}" for c in MONEY_COLUMNS)

CLEAN_LISTINGS = f"""
    SELECT * REPLACE (CASE WHEN isfinite(area) THEN area END AS area, {_PARSED})
    FROM (SELECT * REPLACE ({_STRIPPED}) FROM listings)
"""

LISTINGS_CTE = f"WITH homes AS MATERIALIZED ({CLEAN_LISTINGS})"

LISTING_SUMMARY = LISTINGS_CTE + "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, count(*) - count(x) AS null_count,
           avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM homes)
    """ for name in NUMERIC_COLUMNS)

RENT_BY_CITY = f"""
    SELECT city, count(rent_amount) AS listing_count, avg(rent_amount) AS mean_rent,
           row_number() OVER (ORDER BY round(mean_rent, 6) DESC NULLS LAST, city) AS city_position
    FROM ({CLEAN_LISTINGS})
    WHERE city IS NOT NULL
    GROUP BY city
"""

LISTING_CORRELATIONS = LISTINGS_CTE + "UNION ALL".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
           AS correlation
    FROM homes
    WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a, b in product(NUMERIC_COLUMNS, repeat=2))


def _bin_columns_sql(column: str, prefix: str) -> str:
    """Return SQL for the range (``_low``, ``_high``) and index (``_bin``) of 50 equal-width bins."""
    margin = f"if(min({column}) OVER () = max({column}) OVER (), 0.5, 0)"
    return f"""
        min({column}) OVER () - {margin} AS {prefix}_low,
        max({column}) OVER () + {margin} AS {prefix}_high,
        least(floor(50 * ({column} - {prefix}_low) / ({prefix}_high - {prefix}_low)), 49)::INT
        AS {prefix}_bin"""


def _bin_edge_sql(prefix: str, bin_index: str) -> str:
    return f"{prefix}_low + ({bin_index}) * ({prefix}_high - {prefix}_low) / 50"


RENT_HISTOGRAM = f"""
    {LISTINGS_CTE},
    binned AS (SELECT {_bin_columns_sql("rent_amount", "rent")} FROM homes WHERE rent_amount IS NOT NULL),
    bins AS (
        SELECT *, unnest(range(50))::INT AS bin_number
        FROM (SELECT DISTINCT rent_low, rent_high FROM binned)
    )
    SELECT bin_number, {_bin_edge_sql("rent", "bin_number")} AS lower_edge,
           {_bin_edge_sql("rent", "bin_number + 1")} AS upper_edge,
           (SELECT count(*) FROM binned WHERE rent_bin = bin_number) AS listing_count
    FROM bins
"""

RENT_DENSITY_CURVE = f"""
    {LISTINGS_CTE},
    kernels AS (
        SELECT *, unnest(range(200))::INT AS point_number
        FROM (
            SELECT rent_amount, min(rent_amount) OVER () AS low, max(rent_amount) OVER () AS high,
                   stddev_samp(rent_amount) OVER () * pow(count(*) OVER (), -0.2) AS h
            FROM homes
            WHERE rent_amount IS NOT NULL
        )
        WHERE low < high
    ),
    curve AS (
        SELECT point_number, grid_rent,
               avg(exp(-pow((grid_rent - rent_amount) / h, 2) / 2) / (h * sqrt(2 * pi())))
               AS density
        FROM (SELECT *, low + point_number * (high - low) / 199 AS grid_rent FROM kernels)
        GROUP BY point_number, grid_rent
    )
    SELECT * REPLACE (if(density < 1e-100, 0, density) AS density) FROM curve
"""

AREA_RENT_GRID = f"""
    {LISTINGS_CTE}
    SELECT area_bin, rent_bin, {_bin_edge_sql("area", "area_bin")} AS area_from,
           {_bin_edge_sql("rent", "rent_bin")} AS rent_from, count(*) AS listing_count
    FROM (
        SELECT {_bin_columns_sql("area", "area")}, {_bin_columns_sql("rent_amount", "rent")}
        FROM homes
        WHERE area IS NOT NULL AND rent_amount IS NOT NULL
    )
    GROUP BY ALL
"""

_CODES = ", ".join(
    f"""CASE WHEN {name} IS NOT NULL
             THEN (dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT END AS {name}_code"""
    for name in TEXT_COLUMNS
)
LISTING_CODES = f"SELECT DISTINCT id, {_CODES} FROM listings"
