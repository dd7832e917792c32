WITH $states,
last_entries AS (
    SELECT path, loss, step FROM loss_entries QUALIFY place = max(place) OVER (PARTITION BY path)
)
SELECT path, run_id, readable, if(readable, coalesce(len(history), 0), NULL)::INTEGER AS entries,
       loss AS last_loss, step AS loss_step
FROM states LEFT JOIN last_entries USING (path)
