WITH $counting_steps,
$schedule,
losses AS (SELECT * FROM counting_steps WHERE run_id = 'run-main' AND isfinite(loss)),
spikes AS (
    SELECT s.global_step, s.loss, avg(earlier.loss) AS baseline
    FROM losses s
    JOIN losses earlier ON earlier.global_step BETWEEN s.global_step - 10 AND s.global_step - 1
    GROUP BY ALL HAVING count(*) >= 5 AND s.loss > 1.5 * baseline
)
SELECT global_step, example_id, epoch, loss, baseline, repo_name, file_path
FROM spikes JOIN schedule USING (global_step)
