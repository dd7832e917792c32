WITH RECURSIVE chains(run_id, member, parent, visited) AS (
    SELECT run_id, run_id, parent_run_id, [run_id] FROM train_runs
    UNION ALL
    SELECT c.run_id, r.run_id, r.parent_run_id, visited || [r.run_id]
    FROM chains c JOIN train_runs r ON r.run_id = c.parent
    WHERE NOT list_contains(visited, r.run_id)
),
trained AS (
    SELECT run_id AS member, max(global_step) AS steps, bool_or(isnan(loss)) AS diverged
    FROM step_log GROUP BY run_id
),
summaries AS (
    SELECT run_id,
           CASE WHEN bool_or(list_contains(visited, parent)) THEN 'cycle'
                WHEN bool_or(parent IS NULL) THEN 'complete' ELSE 'broken' END AS status,
           arg_max(member, len(visited)) AS root_run_id, (count(*) - 1)::INTEGER AS depth,
           coalesce(sum(steps) FILTER (member != run_id), 0)::BIGINT AS inherited_steps,
           (count(*) FILTER (member != run_id AND diverged))::INTEGER AS diverged_ancestors
    FROM chains LEFT JOIN trained USING (member)
    GROUP BY run_id
)
SELECT * FROM summaries WHERE status != 'cycle'
UNION ALL BY NAME
SELECT run_id, status FROM summaries WHERE status = 'cycle'
