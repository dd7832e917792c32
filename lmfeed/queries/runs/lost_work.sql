WITH horizons AS (
    SELECT run_id, attempt,
           (SELECT min(resumed_from) FROM run_launches later
            WHERE later.run_id = l.run_id AND later.attempt > l.attempt) AS kept_through
    FROM run_launches l
),
steps AS (
    SELECT DISTINCT run_id, attempt, kept_through, global_step,
           if(global_step > kept_through, epoch_us(logged_at), NULL) AS lost_at
    FROM horizons LEFT JOIN step_log USING (run_id, attempt)
)
SELECT run_id, attempt, count(global_step) AS logged_steps, kept_through,
       count(lost_at) AS lost_steps, coalesce(max(lost_at) - min(lost_at), 0) / 1e6 AS lost_seconds
FROM steps GROUP BY run_id, attempt, kept_through
