"""Column definitions and cleaning for rental listings."""

from pyspark.sql import DataFrame

from tallyhouse.operators.cleaning import parse_currency, parse_numbers
from tallyhouse.operators.columns import require_columns, snake_case_headers

MONEY_COLUMNS = ("hoa", "rent_amount", "property_tax", "fire_insurance", "total")
NUMERIC_COLUMNS = (
    "area",
    "rooms",
    "bathroom",
    "parking_spaces",
    "floor",
    *MONEY_COLUMNS,
)
TEXT_COLUMNS = ("city", "animal", "furniture")

RENT = "rent_amount"
# ``total`` includes the rent, so it is excluded to avoid target leakage.
RENT_PREDICTORS = tuple(name for name in NUMERIC_COLUMNS if name not in (RENT, "total"))


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Convert headers to snake_case and parse the currency and area columns. Keeps all rows."""
    listings = snake_case_headers(raw_df)
    require_columns(listings, ["area", *MONEY_COLUMNS], "the listings table")
    return listings.transform(parse_currency, MONEY_COLUMNS).transform(
        parse_numbers, ["area"]
    )
