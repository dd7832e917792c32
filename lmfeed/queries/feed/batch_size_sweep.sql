WITH candidates AS (SELECT unnest([1, 2, 4, 8, 16, 32]) AS batch_size),
ordered AS (
    SELECT len(input_ids) AS length,
           row_number() OVER (ORDER BY md5('42:0:' || example_id), example_id) - 1 AS pos
    FROM token_rows WHERE input_ids IS NOT NULL
),
batches AS (
    SELECT batch_size, count(*) * max(length) AS size, sum(length) AS used
    FROM ordered, candidates GROUP BY batch_size, pos // batch_size
)
SELECT batch_size, count(size) AS micro_batches, (micro_batches + 3) // 4 AS steps,
       coalesce(sum(size), 0)::BIGINT AS slots, coalesce(sum(size - used), 0)::BIGINT AS pad_slots,
       coalesce(max(size), 0) AS peak_slots
FROM candidates LEFT JOIN batches USING (batch_size)
GROUP BY batch_size
