"""Jobs that clean and explore rental listings."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import distributions, listings, profiling
from tallyhouse.operators.approximate_quantiles import approximate_quantiles
from tallyhouse.operators.columns import cast_columns
from tallyhouse.operators.encoding import (
    Codebook,
    count_categories,
    assign_category_codes,
)
from tallyhouse.operators.listings import NUMERIC_COLUMNS, RENT, TEXT_COLUMNS
from tallyhouse.operators.splitting import split_random
from tallyhouse.session import run_concurrently
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return typed listings, parsing the five monetary columns from currency strings."""
    return listings.clean_listings(read_table(spark, data_dir, "listings", output_dir))


def explore_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory report for the listings and return the summary statistics."""
    output = OutputFolder(spark, output_dir)
    listings_df = materialize(clean_listings(spark, data_dir, output.root))
    report_builders = {
        "listing_columns": lambda: profiling.profile_table(listings_df),
        "rent_histogram": lambda: _rent_histogram(listings_df),
        "rent_density_curve": lambda: _density_curve(listings_df),
        "area_rent_grid": lambda: _area_rent_grid(listings_df),
        "listing_correlations": lambda: profiling.correlation_matrix(
            listings_df, NUMERIC_COLUMNS
        ),
    }
    summary, *_ = run_concurrently(
        spark,
        lambda: output.write_table(
            "listing_summary", profiling.describe_numeric(listings_df, NUMERIC_COLUMNS)
        ),
        lambda: output.write_table("rent_by_city", _rank_cities_by_rent(listings_df)),
        lambda: output.report_all(report_builders),
    )
    return summary


def rent_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean rent in descending order."""
    return _rank_cities_by_rent(clean_listings(spark, data_dir))


def listing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the numeric listing columns."""
    return profiling.correlation_matrix(
        clean_listings(spark, data_dir), NUMERIC_COLUMNS
    )


def rent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rent histogram with 50 equal-width bins."""
    return _rent_histogram(clean_listings(spark, data_dir))


def rent_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of rent on a 200-point grid."""
    return _density_curve(clean_listings(spark, data_dir))


def area_rent_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50x50 histogram of area and rent, as a binned alternative to a scatter plot."""
    return _area_rent_grid(clean_listings(spark, data_dir))


def approx_listing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the numeric listing columns in one scan, within 0.01% rank error."""
    quartiles = approximate_quantiles(
        clean_listings(spark, data_dir), NUMERIC_COLUMNS, 4
    )
    return quartiles.withColumnRenamed("part", "quartile")


def label_encode_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode each text column from 0 in sorted order, saving the codes for new records."""
    listings_df = clean_listings(spark, data_dir).select("id", *TEXT_COLUMNS)
    codes = assign_category_codes(count_categories(listings_df, TEXT_COLUMNS))
    codebook = Codebook(
        OutputFolder(spark, output_dir).write_table("listing_codes", codes)
    )
    encoded_df = codebook.label_encode(listings_df, TEXT_COLUMNS).drop(*TEXT_COLUMNS)
    return cast_columns(
        encoded_df, {f"{name}_code": "int" for name in TEXT_COLUMNS}
    ).distinct()


def listing_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the listings deterministically into exactly 80% training and 20% test rows."""
    ids = materialize(clean_listings(spark, data_dir).select("id").distinct())
    return split_random(ids, ["id"])


def _rank_cities_by_rent(listings_df: DataFrame) -> DataFrame:
    ranking = profiling.rank_group_means(listings_df, "city", RENT)
    return ranking.toDF("city", "listing_count", "mean_rent", "city_position")


def _rent_histogram(listings_df: DataFrame) -> DataFrame:
    return distributions.histogram(listings_df, RENT).withColumnRenamed(
        "value_count", "listing_count"
    )


def _density_curve(listings_df: DataFrame) -> DataFrame:
    return distributions.kde_curve(listings_df, RENT).withColumnRenamed(
        "grid_value", "grid_rent"
    )


def _area_rent_grid(listings_df: DataFrame) -> DataFrame:
    grid = distributions.scatter_bins(listings_df, "area", RENT)
    return grid.toDF("area_bin", "rent_bin", "area_from", "rent_from", "listing_count")
