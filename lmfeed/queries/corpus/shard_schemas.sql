WITH lines AS (
    SELECT DISTINCT shard, line_no, if(json_valid(raw_line), raw_line, NULL)::JSON AS line
    FROM shard_lines
),
members AS (
    SELECT shard, name, min([line_no, place]) AS first_seen,
           bool_or(json_type(line, '/' || name) = 'VARCHAR') AS holds_string
    FROM (SELECT *, unnest(json_keys(line)) AS name,
                 generate_subscripts(json_keys(line), 1) AS place FROM lines)
    GROUP BY ALL
),
layouts AS (
    SELECT shard, list(name ORDER BY first_seen) AS names,
           arg_min(name, first_seen) FILTER (holds_string) AS first_text
    FROM members GROUP BY shard
)
SELECT shard, line_count, object_count, coalesce(names, []) AS member_names,
       'input_ids' IN member_names AS pretokenized,
       CASE WHEN pretokenized THEN NULL WHEN 'code' IN member_names THEN 'code'
            WHEN 'content' IN member_names THEN 'content' ELSE first_text END AS text_column,
       text_column IS NOT NULL
           OR list_has_all(member_names, ['input_ids', 'attention_mask', 'labels']) AS usable
FROM (
    SELECT shard, count(*) AS line_count,
           count(*) FILTER (json_type(line) = 'OBJECT') AS object_count
    FROM lines GROUP BY shard
)
LEFT JOIN layouts USING (shard)
