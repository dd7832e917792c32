WITH $checkpoints
SELECT path, run_id, step, if(outranked_at < modified_at, modified_at, outranked_at) AS expired_at
FROM (
    SELECT *, list_sort(list(modified_at) OVER (
        PARTITION BY run_id ORDER BY newest_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))[kept_per_run] AS outranked_at
    FROM checkpoints
)
