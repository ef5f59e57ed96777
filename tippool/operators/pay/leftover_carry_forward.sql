-- Each venue's days settled in order, with what is left rolling into the next.
WITH RECURSIVE shares AS (
    SELECT venue_id, shift_date, list(hours_share_pct) AS fractions
    FROM (
        SELECT DISTINCT venue_id, shift_date, employee_name, hours_share_pct FROM {{daily_payouts}}
    )
    GROUP BY ALL
), pool_days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY shift_date) AS step
    FROM {{daily_pool_cents}}
    LEFT JOIN shares USING (venue_id, shift_date)
), ledger (venue_id, step, carried_in, paid, carried_out) AS (
    SELECT DISTINCT venue_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM pool_days
    UNION ALL
    SELECT venue_id, step, carried_in, paid, available - paid
    FROM (
        SELECT
            *,
            coalesce(list_sum([round(f * available) FOR f IN fractions]), 0)::BIGINT AS paid
        FROM (
            SELECT d.*, l.carried_out AS carried_in, d.pool_cents + l.carried_out AS available
            FROM ledger AS l
            JOIN pool_days AS d ON d.venue_id = l.venue_id AND d.step = l.step + 1
        )
    )
)
SELECT
    venue_id, shift_date, pool_cents,
    carried_in AS carried_in_cents, paid AS paid_cents, carried_out AS carried_out_cents
FROM ledger
JOIN pool_days USING (venue_id, step)
