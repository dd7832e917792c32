WITH launches AS (
    SELECT *, min(started_at) OVER (
        PARTITION BY run_id ORDER BY attempt ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS next_start
    FROM run_launches
),
stops AS (
    SELECT run_id, attempt, started_at, next_start,
           coalesce(max(global_step), resumed_from) AS stop_step
    FROM launches LEFT JOIN step_log USING (run_id, attempt)
    WHERE exit_reason = 'interrupted'
    GROUP BY run_id, attempt, started_at, next_start, resumed_from
),
folders AS (
    SELECT run_id, try_cast(name[12:] AS BIGINT) AS stop_step, path, modified_at FROM output_listing
    WHERE is_dir AND regexp_full_match(name, 'manual-step[0-9]{1,18}')
),
matches AS (
    SELECT run_id, attempt, stop_step,
           if(modified_at >= started_at AND coalesce(modified_at < next_start, true), path, NULL) AS own
    FROM stops LEFT JOIN folders USING (run_id, stop_step)
)
SELECT run_id, attempt, stop_step, count(own) > 0 AS saved, max(own) AS path
FROM matches
GROUP BY run_id, attempt, stop_step
