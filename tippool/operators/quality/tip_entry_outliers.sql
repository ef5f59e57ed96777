-- Pools more than six median absolute deviations from their venue's median.
WITH centred AS (
    SELECT *, median(amount) OVER (PARTITION BY venue_id) AS middle
    FROM (SELECT *, total_tip_pool::DECIMAL(28, 4) AS amount FROM {{daily_tip_pool}})
), spread AS (
    SELECT *, median(abs(amount - middle)) OVER (PARTITION BY venue_id) AS deviation FROM centred
)
SELECT
    venue_id, shift_date, total_tip_pool,
    middle::DOUBLE AS median_pool,
    deviation::DOUBLE AS median_deviation,
    ((amount - middle) * 100)::DOUBLE / (deviation * 100)::DOUBLE AS score
FROM spread
WHERE deviation > 0 AND abs(amount - middle) > 6 * deviation
