-- Each port's stock, by looking at every cycle on every day.
WITH valid AS (
    SELECT port_code, disc_ts::DATE AS disc, gtot_ts::DATE AS gtot, gtin_ts::DATE AS gtin
    FROM import_cycles
    WHERE issue IS NULL
), port_days AS (
    SELECT port_code, unnest(generate_series(min(disc), (FROM as_of_day), INTERVAL 1 DAY))::DATE AS stock_date
    FROM valid
    GROUP BY port_code
)
SELECT port_code, stock_date,
       count(*) FILTER (disc = stock_date) AS discharged,
       count(*) FILTER (gtot = stock_date) AS gated_out,
       count(*) FILTER (gtin = stock_date) AS returned,
       count(*) FILTER (gtot IS NULL OR gtot > stock_date) AS in_terminal,
       count(*) FILTER (gtot <= stock_date AND (gtin IS NULL OR gtin > stock_date)) AS with_customer
FROM port_days JOIN valid USING (port_code)
WHERE disc <= stock_date
GROUP BY port_code, stock_date
