"""The volume plan in DuckDB SQL."""

from forecourt.plans.calendar_sql import HISTORY_CALENDAR, SEASONALITY, WEEKDAY_FACTOR
from forecourt.plans.listings_sql import CLEAN_LISTINGS
from forecourt.plans.marts_sql import SALE_MONTH

DEALER_DAYS = f"SELECT *, unnest((SELECT list(date_key) FROM ({HISTORY_CALENDAR}))) AS sale_date FROM dim_concession"

VOLUME_SPINE = f"""
    SELECT sale_date, concession_id, group_id, list_median([2, floor(expected), 15])::INTEGER AS nb_sales
    FROM (SELECT *, 8.5 * coalesce(MAP {{'S': 0.6, 'M': 1}}[size], 1.5) * {SEASONALITY} * {WEEKDAY_FACTOR} AS expected
          FROM ({DEALER_DAYS}))
    WHERE isodow(sale_date) < 7"""

EXPAND_ROWS = f"""
    SELECT printf('%s-%s-%04d', concession_id, strftime(sale_date, '%Y%m%d'), sale_seq) AS listing_id,
           concession_id, sale_date, sale_seq
    FROM (SELECT *, unnest(generate_series(1, nb_sales))::INTEGER AS sale_seq FROM ({VOLUME_SPINE}))"""

VOLUME_AGAINST_PLAN = f"""
    SELECT concession_id, {SALE_MONTH}, day.group_id, sum(nb_sales)::BIGINT AS planned,
           coalesce(sum(listed), 0)::BIGINT AS actual, 100 * actual / planned AS attainment_pct,
           count(*) FILTER (listed >= nb_sales) AS nb_days_met
    FROM ({DEALER_DAYS}) AS day
    LEFT JOIN ({VOLUME_SPINE}) USING (concession_id, sale_date)
    LEFT JOIN (SELECT concession_id, sale_date, count(*) AS listed FROM ({CLEAN_LISTINGS}) GROUP BY ALL)
         USING (concession_id, sale_date)
    GROUP BY 1, 2, 3, 4"""
