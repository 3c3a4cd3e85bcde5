-- Defects over everything in bronze, repeats included. A row can count more than once, and a row
-- without a status does not count as uncompleted.
SELECT count(*) AS total_raw_rows,
       count(*) - count(amount) AS null_amount_count,
       count(*) FILTER (WHERE amount < 0) AS negative_amount_count,
       count(*) FILTER (WHERE city = '') AS empty_city_count,
       count(*) FILTER (WHERE status <> 'completed') AS not_completed_orders
FROM bronze_orders_raw;
