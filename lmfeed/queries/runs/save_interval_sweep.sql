WITH candidates AS (SELECT unnest([10, 25, 50, 100, 250, 500]) AS n),
trials AS (
    SELECT n, exit_reason != 'finished' AS early,
           (floor(reached / n) - floor(resumed_from / n))::BIGINT AS made,
           reached - greatest(resumed_from, n * floor(reached / n)::BIGINT) AS unsaved
    FROM candidates, run_launches
    JOIN (SELECT run_id, attempt, max(global_step) AS reached FROM step_log GROUP BY ALL)
        USING (run_id, attempt)
    WHERE reached > resumed_from
)
SELECT n AS save_steps, coalesce(sum(made), 0)::BIGINT AS saves,
       coalesce(sum(unsaved) FILTER (early), 0)::BIGINT AS unsaved_steps,
       coalesce(max(unsaved) FILTER (early), 0) AS worst_unsaved,
       count(*) FILTER (early AND made = 0) AS stops_without_save
FROM candidates LEFT JOIN trials USING (n)
GROUP BY n
