-- The five most recent quality reports. Of runs that started together, the higher one is more recent.
-- A run whose start is unknown cannot be placed, and is left out.
SELECT * EXCEPT (run_id, calculated_at)
FROM dq_orders_report
WHERE calculated_at IS NOT NULL
ORDER BY calculated_at DESC, run_id DESC
LIMIT 5;
