WITH $actions,
save_steps AS (
    SELECT run_id, global_step FROM actions WHERE save_due
    UNION
    SELECT run_id, global_step FROM checks WHERE alerting
),
positions AS (
    SELECT run_id, max(global_step) AS step, arg_max(loss, [global_step, attempt]) AS last_loss
    FROM step_log GROUP BY run_id
)
SELECT run_id, coalesce(step, 0) AS current_step, last_loss, coalesce(raised, 0) AS alerts,
       coalesce(len(saved), 0) AS saves,
       coalesce(saved[:if(save_total_limit > 0, save_total_limit, 5)], []) AS kept_steps
FROM train_runs
LEFT JOIN positions USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS raised FROM checks WHERE alerting GROUP BY run_id)
    USING (run_id)
LEFT JOIN (
    SELECT run_id, list(global_step ORDER BY global_step DESC) AS saved
           FROM save_steps GROUP BY run_id
) USING (run_id)
