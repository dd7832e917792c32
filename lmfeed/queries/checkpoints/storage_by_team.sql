WITH $checkpoints
SELECT team,
       CASE WHEN newest_rank <= kept_per_run THEN 'kept'
            WHEN newest_rank > kept_per_run THEN 'expired'
            WHEN is_dir AND starts_with(name, 'manual-') THEN 'manual' ELSE 'other' END AS kind,
       count(*) AS entries, count(DISTINCT run_id) AS runs,
       sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes IS NULL) AS unsized
FROM (SELECT DISTINCT * FROM output_listing)
LEFT JOIN checkpoints USING (path, run_id)
LEFT JOIN train_runs USING (run_id)
GROUP BY team, kind
