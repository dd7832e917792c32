WITH $checks,
candidates AS (SELECT unnest(range(1, 31))::INTEGER AS threshold_percent),
trials AS (
    SELECT threshold_percent, exit_reason,
           count(*) FILTER (mem_total > 0 AND 100 * mem_available::HUGEINT
                            < threshold_percent * mem_total::HUGEINT) AS raised
    FROM candidates, run_launches LEFT JOIN checks USING (run_id, attempt)
    GROUP BY threshold_percent, run_id, attempt, exit_reason
)
SELECT threshold_percent, coalesce(sum(raised), 0)::BIGINT AS alerts,
       count(*) FILTER (exit_reason = 'out_of_memory' AND raised > 0) AS warned,
       count(*) FILTER (exit_reason = 'out_of_memory' AND raised = 0) AS missed,
       count(*) FILTER (exit_reason != 'out_of_memory' AND raised > 0) AS false_alarms
FROM candidates LEFT JOIN trials USING (threshold_percent)
GROUP BY threshold_percent
