-- The published figures of each day, oldest day first.
SELECT * EXCEPT (run_id, calculated_at)
FROM gold_daily_revenue
ORDER BY order_date;
