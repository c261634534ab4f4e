"""DuckDB SQL for the four marts and their serving snapshots."""

from forecourt.plans.calendar_sql import HISTORY_CALENDAR
from forecourt.plans.listings_sql import CLEAN_LISTINGS

SALE_MONTH = "year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month"
_RANK_MEASURES = {
    "rank_revenue": "total_revenue",
    "rank_volume": "nb_listings",
    "rank_ev_share": "ev_share_pct",
}
KEYS = {
    "listings_detail": "listing_id",
    "concession_daily_kpis": "concession_id, sale_date",
    "model_performance": "brand, model, version, year, month",
    "group_scorecard": "group_id, year, month",
}


def mart_queries(
    listings_sql: str = CLEAN_LISTINGS, dealers_sql: str = "FROM dim_concession"
) -> dict[str, str]:
    """Return each mart's query over the given clean listings and dealers, keyed by mart name."""
    detail_sql = f"""
        SELECT listing_id, sale_date, concession_id, concession_name, city, region, listing.group_id, group_name,
               model_id, brand, model, version, segment, year_immat, age, km, energy, etat, price, nb_photos,
               calendar.* EXCLUDE (date_key, day_of_week)
        FROM ({listings_sql}) AS listing
        JOIN ({dealers_sql}) USING (concession_id)
        LEFT JOIN ({HISTORY_CALENDAR}) AS calendar ON date_key = sale_date"""
    price_aggs = "sum(price)::BIGINT AS total_revenue, mean(price) AS avg_price"
    profile_aggs = (
        "mean(age) AS avg_age, mean(km) AS avg_km, mean(nb_photos) AS avg_photos"
    )
    new_count = "count(*) FILTER (etat = 'Neuf')"
    ev_count = "count(*) FILTER (energy = 'Électrique')"
    energy_aggs = f"{ev_count} AS nb_electrique, count(*) FILTER (energy = 'Hybride') AS nb_hybride"
    kpis_sql = f"""
        SELECT concession_id, concession_name, city, region, dealer_group AS group_id, group_name, sale_date,
               count(*) AS nb_listings, {new_count} AS nb_neuf, count(etat) - {new_count} AS nb_occasion, {price_aggs},
               coalesce(sum(price) FILTER (etat = 'Neuf'), 0)::BIGINT AS revenue_neuf,
               coalesce(sum(price) FILTER (etat <> 'Neuf'), 0)::BIGINT AS revenue_occasion, {profile_aggs}, {energy_aggs},
               count(*) FILTER (energy IN ('Essence', 'Diesel', 'GPL', 'Essence + GPL')) AS nb_thermique,
               day_name, is_weekend, week_iso, month, quarter, year
        FROM ({detail_sql}) JOIN (SELECT concession_id, group_id AS dealer_group FROM ({dealers_sql})) USING (concession_id)
        GROUP BY ALL"""
    models_sql = f"""
        SELECT brand, model, version, segment, {SALE_MONTH}, count(*) AS nb_listings, {price_aggs},
               median(price::DOUBLE) AS median_price, {profile_aggs}, {new_count} AS nb_neuf, {energy_aggs}
        FROM ({listings_sql})
        GROUP BY ALL"""
    rank_exprs = ", ".join(
        f"""(SELECT 1 + count(*) FROM groups AS rival
             WHERE (rival.year, rival.month) = (own.year, own.month) AND rival.{col} > own.{col})::INTEGER AS {name}"""
        for name, col in _RANK_MEASURES.items()
    )
    scorecard_sql = f"""
        WITH groups AS (
            SELECT group_id, group_name, {SALE_MONTH}, count(*) AS nb_listings, {price_aggs}, {ev_count} AS nb_ev,
                   100 * {ev_count} / count(*) AS ev_share_pct, 100 * {new_count} / count(*) AS neuf_share_pct,
                   count(DISTINCT concession_id) AS nb_concessions
            FROM ({detail_sql})
            GROUP BY ALL)
        SELECT *, {rank_exprs} FROM groups AS own"""
    return dict(zip(KEYS, (detail_sql, kpis_sql, models_sql, scorecard_sql)))


def has_valid_key(mart_name: str) -> str:
    """Build a window predicate that checks a mart row's primary key is unique and non-null."""
    key_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in KEYS[mart_name].split(", ")
    )
    return f"(count(*) OVER (PARTITION BY {KEYS[mart_name]}) = 1 AND {key_not_null})"


def snapshot_queries(listings_sql: str = CLEAN_LISTINGS) -> dict[str, str]:
    return {
        name: f"FROM ({query}) QUALIFY {has_valid_key(name)}"
        for name, query in mart_queries(listings_sql).items()
    }


def revenue(table_name: str) -> str:
    return f"coalesce(sum({'price' if 'listings' in table_name else 'total_revenue'}), 0)::BIGINT"


LISTINGS_DETAIL = mart_queries()["listings_detail"]
CONCESSION_DAILY_KPIS = mart_queries()["concession_daily_kpis"]
MODEL_PERFORMANCE = mart_queries()["model_performance"]
GROUP_SCORECARD = mart_queries()["group_scorecard"]
