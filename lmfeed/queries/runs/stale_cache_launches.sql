WITH uses AS (
    SELECT run_id, attempt, host, cache_dir, started_at,
           [dataset_id, coalesce(max_length, 256)::VARCHAR, model_name,
               coalesce(split, 'train')] AS recipe
    FROM run_launches JOIN train_runs USING (run_id)
)
SELECT run_id, attempt, host, filled_by,
       [name FOR name, i IN ['dataset_id', 'max_length', 'model_name', 'split']
        IF recipe[i] != filled_with[i]] AS differences
FROM (
    SELECT *, first(run_id) OVER same_cache AS filled_by,
           first(recipe) OVER same_cache AS filled_with
    FROM uses
    WINDOW same_cache AS (PARTITION BY host, cache_dir ORDER BY started_at, run_id, attempt)
)
WHERE recipe != filled_with
