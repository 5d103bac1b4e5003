-- The day to which open clocks run.
SELECT max(event_ts)::DATE AS as_of_date FROM priced_facts
