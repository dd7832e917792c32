$train_examples,
$schedule,
batches AS (
    SELECT epoch, global_step, pos AS micro_batch, [example_id] AS example_ids,
           [e.input_ids] AS input_ids, [attention_mask] AS attention_mask,
           [[if(id = 50256, -100, id) FOR id IN e.input_ids]] AS labels
    FROM schedule JOIN examples e ON key = example_id
)
