"""The business queries in DuckDB SQL, computed directly from listings rather than from the aggregated marts."""

from forecourt.plans.listings_sql import CLEAN_LISTINGS
from forecourt.plans.marts_sql import LISTINGS_DETAIL, SALE_MONTH


def rounded_mean(column: str) -> str:
    return f"((2 * sum({column}) + count(*)) // (2 * count(*)))::DOUBLE"


def rounded_share(condition: str) -> str:
    return f"((2000 * count(*) FILTER ({condition}) + count(*)) // (2 * count(*))) / 10"


_NB_EV = "count(*) FILTER (energy = 'Électrique') AS nb_ev"
EV_SHARE = rounded_share("energy = 'Électrique'") + " AS part_ev_pct"
NEW_SHARE = rounded_share("etat = 'Neuf'") + " AS part_neuf_pct"

TOP_DEALERS_BY_REVENUE = f"""
    FROM ({LISTINGS_DETAIL})
    SELECT concession_name, region, group_name, sum(price)::BIGINT AS ca, count(*) AS nb_annonces,
           {rounded_mean("price")} AS prix_moyen
    GROUP BY ALL ORDER BY ca DESC, 1, 2, 3 LIMIT 10"""

TOP_DEALERS_BY_NEW = f"""
    FROM ({LISTINGS_DETAIL})
    SELECT concession_name, count(*) FILTER (etat = 'Neuf') AS nb_neuf
    GROUP BY ALL ORDER BY nb_neuf DESC, 1 LIMIT 10"""

EV_SHARE_BY_GROUP = f"""
    FROM ({LISTINGS_DETAIL})
    SELECT group_name, count(*) AS total, {_NB_EV}, {EV_SHARE}
    GROUP BY ALL ORDER BY part_ev_pct DESC, 1"""

BEST_EV_GROUP = f"SELECT group_name, part_ev_pct FROM ({EV_SHARE_BY_GROUP} LIMIT 1)"

GROUP_RANKING_NEW_SHARE = f"""
    FROM ({LISTINGS_DETAIL})
    SELECT group_name, sum(price)::BIGINT AS ca, {NEW_SHARE}, (rank() OVER (ORDER BY ca DESC))::INTEGER AS rank_revenue
    GROUP BY group_name ORDER BY rank_revenue, 1"""

MONTHLY_EV_TREND = f"""
    FROM ({LISTINGS_DETAIL})
    SELECT year, month, {_NB_EV}, count(*) AS total, {EV_SHARE}
    GROUP BY ALL ORDER BY year NULLS FIRST, month"""

TOP_MODELS_BY_VOLUME = f"""
    FROM (SELECT brand, model, version, segment, {SALE_MONTH}, count(*) AS listed, sum(price) AS revenue
          FROM ({CLEAN_LISTINGS}) GROUP BY ALL)
    SELECT brand, model, version, segment, sum(listed)::BIGINT AS nb_annonces, sum(revenue)::BIGINT AS ca,
           floor(mean(revenue / listed) + 0.5) AS prix_moyen
    GROUP BY ALL ORDER BY nb_annonces DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST LIMIT 10"""

TOP_MODELS_BY_REVENUE = f"""
    FROM ({CLEAN_LISTINGS})
    SELECT brand, model, version, sum(price)::BIGINT AS ca
    GROUP BY ALL ORDER BY ca DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 3"""

BEST_MODEL_OF_MONTH = f"""
    FROM (FROM ({CLEAN_LISTINGS}) QUALIFY last_day(sale_date) = last_day(max(sale_date) OVER ()))
    SELECT {SALE_MONTH}, brand, model, count(*) AS nb_annonces
    GROUP BY ALL ORDER BY nb_annonces DESC, brand NULLS FIRST, model NULLS FIRST LIMIT 1"""

USED_PRICE_BY_YEAR = f"""
    FROM ({LISTINGS_DETAIL})
    SELECT year_immat, count(*) AS nb, {rounded_mean("price")} AS prix_moyen, {rounded_mean("km")} AS km_moyen
    WHERE model = 'Brisanne' AND etat <> 'Neuf'
    GROUP BY ALL ORDER BY 1 DESC NULLS LAST"""

USED_PRICE_BY_MODEL = f"""
    FROM ({LISTINGS_DETAIL})
    SELECT model, count(*) AS nb, {rounded_mean("price")} AS prix_moyen
    WHERE brand = 'Veltrane' AND etat <> 'Neuf'
    GROUP BY ALL"""
