SELECT split, batch_size, epochs, total_examples, 4 * batch_size::BIGINT AS effective_batch,
       ceil(total_examples / effective_batch)::BIGINT AS steps_per_epoch,
       steps_per_epoch * epochs AS max_steps
FROM (
    SELECT split, count(*) AS total_examples, unnest([1, 2]) AS batch_size, unnest([2, 3]) AS epochs
    FROM code_files GROUP BY split
)
