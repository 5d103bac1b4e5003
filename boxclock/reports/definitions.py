"""SQL definitions for reports that override a layer's default inputs, such as the as-of date."""

from boxclock.definitions import build_definition_sql

CHARGES_AS_OF_DATE = f"""
SELECT container_no, cycle_no, charge_type, booking_ref, start_date, charge_days, is_open, charge_usd,
       charge_days < 1 AS below_one_day, as_of_date
FROM ({build_definition_sql("cycle_charges", as_of_day="SELECT DATE '2026-05-31' AS as_of_date")})
"""

_PERIOD_END = "SELECT DATE '2026-03-31' AS as_of_date"
_PERIOD_FACTS = "SELECT * FROM event_facts WHERE event_ts < '2026-04-01'"
_FACTS_AT_CLOSE = f"{_PERIOD_FACTS} AND event_id IN (SELECT event_id FROM staged_events WHERE loaded_at < '2026-04-02')"

LATE_DATA_RESTATEMENT = f"""
WITH reported AS ({build_definition_sql("cycle_charges", as_of_day=_PERIOD_END, priced_facts=_FACTS_AT_CLOSE)}),
     restated AS ({build_definition_sql("cycle_charges", as_of_day=_PERIOD_END, priced_facts=_PERIOD_FACTS)})
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       count(a.charge_usd) AS reported_charges, count(b.charge_usd) AS restated_charges,
       coalesce(sum(a.charge_usd), 0) AS reported_usd, coalesce(sum(b.charge_usd), 0) AS restated_usd,
       restated_usd - reported_usd AS change_usd,
       count(*) FILTER (a.charge_usd IS DISTINCT FROM b.charge_usd) AS changed_charges
FROM reported a
FULL JOIN restated b ON a.customer_id = b.customer_id AND a.container_no = b.container_no
                    AND a.booking_ref IS NOT DISTINCT FROM b.booking_ref AND a.charge_type = b.charge_type
GROUP BY 1
"""
