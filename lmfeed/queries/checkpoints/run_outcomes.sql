WITH $checkpoints,
manual AS (
    SELECT run_id, bool_or(name = 'manual-final') AS finished,
           max(try_cast(name[12:] AS BIGINT))
               FILTER (regexp_full_match(name, 'manual-step[0-9]{1,18}')) AS manual_step
    FROM output_listing WHERE is_dir GROUP BY run_id
)
SELECT run_id,
       CASE WHEN finished THEN 'finished'
            WHEN manual_step IS NOT NULL AND (checkpoint_step > manual_step) IS NOT TRUE
                THEN 'interrupted'
            WHEN checkpoint_step IS NOT NULL THEN 'resumable' ELSE 'nothing_saved' END AS status,
       checkpoint_step, manual_step,
       if(status = 'interrupted', manual_step - coalesce(checkpoint_step, 0), 0) AS ignored_steps
FROM train_runs
LEFT JOIN manual USING (run_id)
LEFT JOIN (SELECT run_id, max(step) AS checkpoint_step FROM checkpoints GROUP BY run_id)
    USING (run_id)
