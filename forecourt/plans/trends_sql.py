"""The trend reports in DuckDB SQL, implemented with self-joins and a per-dealer date spine."""

from forecourt.plans.calendar_sql import days
from forecourt.plans.listings_sql import CLEAN_LISTINGS
from forecourt.plans.marts_sql import CONCESSION_DAILY_KPIS, SALE_MONTH

MODEL_PRICE_TREND = f"""
    WITH months AS (
        SELECT brand, model, {SALE_MONTH}, count(*) AS nb_listings, median(price::DOUBLE) AS median_price,
               100 * count(*) FILTER (energy = 'Électrique') / count(*) AS ev_share_pct
        FROM ({CLEAN_LISTINGS}) GROUP BY ALL)
    SELECT own.brand, own.model, own.year, own.month, own.nb_listings,
           (rank() OVER (PARTITION BY own.year, own.month ORDER BY own.nb_listings DESC))::INTEGER AS rank_volume,
           own.ev_share_pct, own.median_price, earlier.median_price AS prev_median_price,
           100 * (own.median_price - earlier.median_price) / earlier.median_price AS price_change_pct
    FROM months AS own
    LEFT JOIN months AS earlier
      ON earlier.brand IS NOT DISTINCT FROM own.brand AND earlier.model IS NOT DISTINCT FROM own.model
     AND make_date(earlier.year, earlier.month, 1) + INTERVAL 1 MONTH = make_date(own.year, own.month, 1)"""

DEALER_ROLLING_KPIS = f"""
    WITH kpis AS ({CONCESSION_DAILY_KPIS})
    SELECT *, (rank() OVER (PARTITION BY group_id, sale_date ORDER BY revenue_28d DESC))::INTEGER AS rank_in_group
    FROM (SELECT own.concession_id, own.sale_date, own.group_id,
                 sum(earlier.nb_listings) FILTER (own.sale_date - earlier.sale_date < 7)::BIGINT AS listings_7d,
                 sum(earlier.total_revenue) FILTER (own.sale_date - earlier.sale_date < 7)::BIGINT AS revenue_7d,
                 sum(earlier.total_revenue)::BIGINT AS revenue_28d
          FROM kpis AS own JOIN kpis AS earlier
            ON earlier.concession_id = own.concession_id AND own.sale_date - earlier.sale_date BETWEEN 0 AND 27
          GROUP BY ALL)"""

SILENT_DEALER_SPELLS = f"""
    WITH listings AS ({CLEAN_LISTINGS}),
    open_days AS (
        SELECT list(date_key ORDER BY date_key) AS dates
        FROM ({days("(SELECT min(sale_date) FROM listings)", "(SELECT max(sale_date) FROM listings)")})
        WHERE isodow(date_key) < 7),
    dealer_days AS (
        SELECT concession_id, unnest(dates) AS sale_date, generate_subscripts(dates, 1) AS day_no,
               dates[-1] AS final_day
        FROM (SELECT concession_id, (FROM open_days) AS dates FROM dim_concession)),
    silent AS (
        SELECT *, day_no - row_number() OVER (PARTITION BY concession_id ORDER BY day_no) AS spell
        FROM dealer_days ANTI JOIN listings USING (concession_id, sale_date))
    SELECT concession_id, min(sale_date) AS first_day, max(sale_date) AS last_day, count(*)::INTEGER AS nb_open_days,
           bool_or(sale_date = final_day) AS ongoing
    FROM silent GROUP BY concession_id, spell HAVING count(*) >= 6"""
