-- checkpoints: each with its rank in its run, and the number that the run keeps.
checkpoints AS (
    SELECT path, run_id, step, modified_at,
           row_number() OVER (PARTITION BY run_id ORDER BY step DESC, path DESC) AS newest_rank,
           if(save_total_limit > 0, save_total_limit, 5) AS kept_per_run
    FROM (
        SELECT DISTINCT *, string_split(name, '-')[-1] AS digits, try_cast(digits AS BIGINT) AS step
        FROM output_listing
        WHERE is_dir AND starts_with(name, 'checkpoint-')
            AND regexp_full_match(digits, '[0-9]{1,18}')
    )
    LEFT JOIN train_runs USING (run_id)
)
