WITH $checkpoints,
due AS (
    SELECT run_id, attempt, max(global_step) AS due
    FROM step_log LEFT JOIN train_runs USING (run_id)
    WHERE global_step > 0 AND global_step % if(save_steps > 0, save_steps, 50) = 0
    GROUP BY run_id, attempt
),
evidence AS (
    SELECT run_id, attempt, resumed_from, started_at,
           max(resumed_from) OVER earlier AS resumed_before, max(due) OVER earlier AS due_before
    FROM run_launches LEFT JOIN due USING (run_id, attempt)
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY started_at, attempt
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
launches AS (
    SELECT run_id, attempt, resumed_from,
           coalesce(greatest(resumed_before, (
               SELECT max(step) FROM checkpoints
               WHERE checkpoints.run_id = evidence.run_id AND modified_at <= started_at
           )), 0) AS available_step,
           coalesce(due_before, 0) AS due_step
    FROM evidence
)
SELECT *,
       CASE WHEN resumed_from < available_step THEN 'older'
            WHEN resumed_from = greatest(available_step, due_step) THEN 'latest'
            ELSE 'unknown' END AS verdict,
       greatest(available_step - resumed_from, 0) AS repeated_steps
FROM launches
