WITH $checks
SELECT run_id, attempt, min(global_step) AS first_step, max(global_step) AS last_step,
       count(*) AS alerts, min(mem_fraction) AS lowest_fraction,
       max(last_check) > last_step AS recovered
FROM (
    SELECT *, max(global_step) OVER (PARTITION BY run_id, attempt) AS last_check,
           sum((NOT alerting)::INTEGER) OVER (PARTITION BY run_id, attempt ORDER BY global_step)
               AS calm_checks
    FROM checks
)
WHERE alerting
GROUP BY run_id, attempt, calm_checks
