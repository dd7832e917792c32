WITH RECURSIVE accepted AS (
    SELECT shard, line_no, line, row_number() OVER (ORDER BY shard, line_no) - 1 AS example_id
    FROM (
        SELECT DISTINCT shard, line_no, if(json_valid(raw_line), raw_line, NULL)::JSON AS line
        FROM shard_lines WHERE starts_with(shard, 'train/')
    )
    WHERE json_type(line) = 'OBJECT'
      AND coalesce(json_type(line, '/code'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(line, '/content'), 'NULL') IN ('VARCHAR', 'NULL')
),
texts AS (
    SELECT example_id AS key,
           if(bool_or(json_exists(line, '/code')) OVER (), line ->> '/code',
               line ->> '/content') AS text
    FROM accepted
),
$encoded
SELECT example_id, shard, line_no, input_ids, attention_mask, input_ids AS labels
FROM accepted JOIN examples ON key = example_id
