WITH visits AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || example_id), example_id
           ) - 1 AS pos,
           pos // 2 AS micro_batch,
           epoch * ((count(*) OVER (PARTITION BY epoch) + 7) // 8) + pos // 8 + 1 AS global_step
    FROM (
        SELECT example_id, input_ids AS ids, attention_mask AS mask, unnest([0, 1]) AS epoch
        FROM token_rows
        WHERE len(input_ids) = len(attention_mask)
          AND len([x FOR x IN input_ids || attention_mask IF x IS NULL]) = 0
    )
)
SELECT epoch, global_step, micro_batch, list(example_id ORDER BY pos) AS example_ids,
       list(list_resize(ids, width, 50256) ORDER BY pos) AS input_ids,
       list(list_resize(mask, width, 0) ORDER BY pos) AS attention_mask,
       list([if(id = 50256, -100, id) FOR id IN list_resize(ids, width, 50256)] ORDER BY pos)
           AS labels
FROM (SELECT *, max(len(ids)) OVER (PARTITION BY epoch, micro_batch) AS width FROM visits)
GROUP BY epoch, global_step, micro_batch
