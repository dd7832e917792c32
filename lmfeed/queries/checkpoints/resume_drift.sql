WITH $checkpoints,
$schedule,
$latest_changes,
resume AS (SELECT coalesce(max(step), 0) FROM checkpoints WHERE run_id = 'run-main'),
changed_corpus AS (
    SELECT example_id FROM code_files FULL JOIN latest_changes USING (example_id)
    WHERE coalesce(wanted, code_files.split = 'train')
),
new_schedule AS (
    SELECT example_id,
           row_number() OVER (
               PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || example_id), example_id
           ) - 1 AS pos,
           epoch * ((count(*) OVER (PARTITION BY epoch) + 3) // 4) + pos // 4 + 1 AS global_step
    FROM (SELECT example_id, unnest([0, 1]) AS epoch FROM changed_corpus)
),
consumed AS (
    SELECT example_id, count(*) FILTER (global_step <= (FROM resume)) AS visits
    FROM schedule GROUP BY example_id
),
remaining AS (
    SELECT example_id, count(*) FILTER (global_step > (FROM resume)) AS remaining_visits
    FROM new_schedule GROUP BY example_id
)
SELECT example_id, visits IS NULL AS is_new, coalesce(visits, 0) AS consumed_visits,
       remaining_visits,
       if(consumed_visits + remaining_visits < 2, 'skipped', 'repeated') AS effect
FROM remaining LEFT JOIN consumed USING (example_id)
WHERE consumed_visits + remaining_visits != 2
