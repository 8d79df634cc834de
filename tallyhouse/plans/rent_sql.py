"""The rent baselines in DuckDB SQL."""

from tallyhouse.plans.listings_sql import CLEAN_LISTINGS, RENT_BY_CITY

CITY_RENT_LINES = f"""
    SELECT city, count(*) AS listing_count,
           CASE WHEN min(area) < max(area) THEN regr_intercept(rent_amount, area) END AS intercept,
           CASE WHEN min(area) < max(area) THEN regr_slope(rent_amount, area) END AS slope
    FROM ({CLEAN_LISTINGS})
    WHERE city IS NOT NULL AND area IS NOT NULL AND rent_amount IS NOT NULL
    GROUP BY city
"""

BASELINE_ERRORS = f"""
    WITH errors AS (
        SELECT rent_amount, unnest(['city_mean', 'city_line']) AS baseline,
               unnest([mean_rent, intercept + slope * area]) - rent_amount AS error
        FROM ({CLEAN_LISTINGS})
        LEFT JOIN ({RENT_BY_CITY}) USING (city)
        LEFT JOIN ({CITY_RENT_LINES}) USING (city)
    )
    SELECT baseline, count(error) AS listing_count, avg(abs(error)) AS mae,
           avg(error * error) AS mse,
           CASE WHEN min(rent_amount) < max(rent_amount) THEN 1 - mse / var_pop(rent_amount) END
           AS r2
    FROM (VALUES ('city_mean'), ('city_line')) names(baseline)
    LEFT JOIN (SELECT * FROM errors WHERE error IS NOT NULL) USING (baseline)
    GROUP BY baseline
"""
