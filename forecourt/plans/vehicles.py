"""Vehicle valuation, imputation of missing listing attributes and clamping of out-of-range values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import IS_NEW
from forecourt.functions import vehicles
from forecourt.functions.draws import uniform_or_midpoint, hash_uniform
from forecourt.functions.sql_text import quote_identifier
from forecourt.operators.keyed import number_duplicates
from forecourt.plans.listings import (
    read_clean_listings,
    cast_integer_columns,
    with_sale_date,
)
from forecourt.sources.tables import read_table

MIN_USED_KM = 1000
MIN_PHOTOS, MAX_PHOTOS = 1, 25


def with_book_price(listings: DataFrame, seed: str | None = None) -> DataFrame:
    """Add `depreciation` and `book_price`. Requires `age` and the model's `price_min` and `price_max`.

    The book price is the midpoint of the price band, depreciated and rounded half up. With a `seed`,
    the base price is sampled deterministically from the band, with up to 10% noise applied.
    """
    with_draws = listings.withColumns(
        {
            "depreciation": vehicles.depreciation("age"),
            "_in_band": uniform_or_midpoint(seed, "price band", "listing_id").cast(
                "decimal(4, 3)"
            ),
            "_margin": uniform_or_midpoint(seed, "margin", "listing_id").cast(
                "decimal(3, 2)"
            ),
        }
    )
    base_price_expr = "price_min + (price_max - price_min) * _in_band"
    book_price_expr = (
        f"bigint(round(({base_price_expr}) * depreciation * (0.9 + 0.2 * _margin)))"
    )
    priced = with_draws.withColumns(
        {
            "book_price": F.expr(book_price_expr),
            "depreciation": F.expr("double(depreciation)"),
        }
    )
    return priced.drop("_in_band", "_margin")


def impute_categories(listings: DataFrame, seed: str = "") -> DataFrame:
    """Add `etat_filled` and `energy_filled`, keeping source values and imputing nulls by weighted sampling.

    Sampling hashes the whole row and its index among duplicates, so duplicates are imputed independently
    and row order does not affect the result. Only rows with missing values are shuffled.
    """
    is_complete = F.expr("etat IS NOT NULL AND energy IS NOT NULL")
    numbered = number_duplicates(listings.filter(~is_complete), "_copy")
    # Serialize to JSON because hashing the columns directly would not distinguish which one is null.
    row_json_expr = (
        f"to_json(struct({', '.join(map(quote_identifier, numbered.columns))}))"
    )
    draw_cols = {
        f"_{name}": hash_uniform(f"{seed}/{name}", row_json_expr)
        for name in ("etat", "energy")
    }
    with_draws = numbered.withColumns(draw_cols).unionByName(
        listings.filter(is_complete), allowMissingColumns=True
    )
    return with_draws.withColumns(
        {
            "etat_filled": F.coalesce(
                "etat", vehicles.sample_condition("age", "_etat")
            ),
            "energy_filled": F.coalesce(
                "energy", vehicles.sample_energy("segment", "_energy")
            ),
        }
    ).drop("_copy", "_etat", "_energy")


def impute_and_clamp_numbers(listings: DataFrame, seed: str | None = None) -> DataFrame:
    """Impute and clamp `year_immat`, `km` and `nb_photos`, and recompute `age`. Requires `year_min` and `year_max`.

    Nulls are replaced with a typical value or, given a `seed`, a deterministic sample from the typical range.
    """
    draw_cols = {
        f"_{name}": uniform_or_midpoint(seed, name, "listing_id")
        for name in ("year", "km", "photos")
    }
    year_expr = "least(greatest(coalesce(year_immat, year_max - _years_before), year_min), year_max)"
    km_expr = f"if({IS_NEW}, 0, greatest(if(km >= 0, km, _usual_km), {MIN_USED_KM}))"
    photos_expr = f"least(greatest(coalesce(nb_photos, _usual_photos), {MIN_PHOTOS}), {MAX_PHOTOS})"
    return (
        listings.withColumns(draw_cols)
        .withColumn("_years_before", vehicles.sample_registration_year_offset("_year"))
        .withColumn("year_immat", F.expr(f"int({year_expr})"))
        .withColumn("age", F.expr("year(sale_date) - year_immat"))
        .withColumns(
            {
                "_usual_km": vehicles.sample_km("age", "_km"),
                "_usual_photos": vehicles.sample_photo_count("age", "_photos"),
            }
        )
        .withColumns(
            {
                "km": F.expr(f"int({km_expr})"),
                "nb_photos": F.expr(f"int({photos_expr})"),
            }
        )
        .drop(*draw_cols, "_years_before", "_usual_km", "_usual_photos")
    )


def depreciated_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings of known models with their book price and `price_gap` (asking price minus book price)."""
    price_bands = read_table(spark, data_dir, "dim_model").select(
        "model_id", "price_min", "price_max"
    )
    priced = with_book_price(
        read_clean_listings(spark, data_dir).join(price_bands, "model_id")
    )
    return priced.selectExpr(
        "listing_id",
        "model_id",
        "age",
        "depreciation",
        "book_price",
        "price",
        "price - book_price AS price_gap",
    )


def weighted_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean listings with missing condition and energy type imputed using age and segment weights."""
    listings = read_clean_listings(spark, data_dir)
    return impute_categories(
        listings.select("listing_id", "age", "segment", "etat", "energy")
    )


def bounded_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and clamp registration year, mileage and photo count for listings with a sale date and a known model."""
    dated_listings = with_sale_date(
        cast_integer_columns(read_table(spark, data_dir, "car_listings"))
    ).filter("sale_date IS NOT NULL")
    model_years = read_table(spark, data_dir, "dim_model").select(
        "model_id", "year_min", "year_max"
    )
    imputed = impute_and_clamp_numbers(dated_listings.join(model_years, "model_id"))
    return imputed.select(
        "listing_id", "model_id", "year_immat", "age", "km", "nb_photos"
    )
