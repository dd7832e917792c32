$train_examples,
targets AS (
    SELECT * FROM (
        SELECT key AS example_id, (generate_subscripts(kept, 1) - 1)::INTEGER AS position,
               unnest(kept) AS input_id, unnest(kept[2:]) AS target_id
        FROM examples
    )
    WHERE target_id != 50256
)
