WITH RECURSIVE $latest_changes,
texts AS (
    SELECT example_id AS key, content AS text, change_id FROM latest_changes WHERE wanted
    UNION ALL
    SELECT example_id, content, NULL FROM code_files
    WHERE split = 'train' AND example_id NOT IN (SELECT example_id FROM code_changes)
),
$encoded
SELECT key AS example_id, input_ids, attention_mask, input_ids AS labels, change_id
FROM examples JOIN texts USING (key)
