"""DuckDB SQL for the bronze and silver listing layers and their data quality reports."""

COLUMNS = """listing_id, sale_date, concession_id, group_id, model_id, brand, model, version, segment,
             year_immat, km, energy, etat, price, nb_photos"""


def parse_integer(expr: str) -> str:
    return f"try_cast(CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN trim({expr}) END AS INTEGER)"


def parse_date_sql(expr: str) -> str:
    well_formed = (
        rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"try_cast(CASE WHEN {well_formed} THEN {expr} END AS DATE)"


def cast_integer_columns(raw_sql: str) -> str:
    casts = ", ".join(
        f"{parse_integer(name)} AS {name}"
        for name in ("year_immat", "km", "price", "nb_photos")
    )
    return f"SELECT * REPLACE ({casts}) FROM ({raw_sql})"


def with_sale_date(listings_sql: str) -> str:
    return f"SELECT * REPLACE ({parse_date_sql('sale_date')} AS sale_date) FROM ({listings_sql})"


def bronze(raw_sql: str) -> str:
    return f"SELECT * FROM ({cast_integer_columns(raw_sql)}) WHERE price > 0"


def clean(raw_sql: str) -> str:
    return f"""
        SELECT *, try_cast(year(sale_date) - year_immat AS INTEGER) AS age
        FROM ({with_sale_date(bronze(raw_sql))})
        WHERE listing_id IS NOT NULL AND sale_date IS NOT NULL AND km >= 0"""


RAW_LISTINGS = f"SELECT {COLUMNS} FROM car_listings"
CLEAN_LISTINGS = clean(RAW_LISTINGS)

DEDUPE_LISTINGS = f"""
    SELECT DISTINCT ON (listing_id) {COLUMNS}
    FROM car_listings
    ORDER BY arrived_at DESC, {COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST"""

# All raw rows after type casting, with the result of each quality rule.
LISTINGS_WITH_RULE_RESULTS = f"""
    SELECT *, [
        ('bronze', 'valid_concession_id', 'warn', concession_id IS NOT NULL),
        ('bronze', 'valid_model_id', 'warn', model_id IS NOT NULL),
        ('bronze', 'valid_price', 'drop', price > 0),
        ('silver', 'valid_listing_id', 'drop', listing_id IS NOT NULL),
        ('silver', 'valid_sale_date', 'drop', sale_date IS NOT NULL),
        ('silver', 'positive_price', 'drop', price > 0),
        ('silver', 'non_negative_km', 'drop', km >= 0),
        ('silver', 'valid_etat', 'warn',
         etat IN ('Neuf', 'Occasion - Excellent', 'Occasion - Bon', 'Occasion - Correct')),
        ('silver', 'valid_energy', 'warn',
         energy IN ('Essence', 'Diesel', 'Hybride', 'Électrique', 'GPL', 'Essence + GPL')),
        ('silver', 'reasonable_price', 'warn', price < 200000),
        ('silver', 'valid_year', 'warn', year_immat BETWEEN 2000 AND 2026),
        ('silver', 'valid_photos', 'warn', nb_photos BETWEEN 1 AND 30)
    ]::STRUCT(layer TEXT, rule_name TEXT, action TEXT, holds BOOLEAN)[] AS outcomes
    FROM ({with_sale_date(cast_integer_columns("FROM car_listings"))})"""

QUALITY_RULE_REPORT = f"""
    SELECT layer, rule_name, action,
           count(*) FILTER (layer = 'bronze' OR price > 0) AS nb_checked,
           count(*) FILTER ((layer = 'bronze' OR price > 0) AND holds IS NOT TRUE) AS nb_failed
    FROM (SELECT price, unnest(outcomes, recursive := true) FROM ({LISTINGS_WITH_RULE_RESULTS}))
    GROUP BY ALL"""

REJECTED_LISTINGS = f"""
    SELECT * FROM (
        SELECT {COLUMNS},
               if({parse_integer("price")} > 0, 'silver', 'bronze') AS layer,
               if(layer = 'bronze', ['valid_price'], list_concat(
                   if(listing_id IS NULL, ['valid_listing_id'], []),
                   if({parse_date_sql("sale_date")} IS NULL, ['valid_sale_date'], []),
                   if({parse_integer("km")} >= 0, [], ['non_negative_km']))) AS failed_rules
        FROM car_listings)
    WHERE len(failed_rules) > 0"""

WARNED_LISTINGS = f"""
    SELECT {COLUMNS}, try_cast(year(sale_date) - year_immat AS INTEGER) AS age,
           [rule.rule_name FOR rule IN broken] AS warnings
    FROM (SELECT *, [rule FOR rule IN outcomes IF rule.holds IS NOT TRUE] AS broken FROM ({LISTINGS_WITH_RULE_RESULTS}))
    WHERE list_distinct([rule.action FOR rule IN broken]) = ['warn']"""
