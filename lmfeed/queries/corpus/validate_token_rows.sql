SELECT * FROM (
    SELECT example_id, unnest([
        if(input_ids IS NULL OR attention_mask IS NULL OR labels IS NULL, 'missing_array', NULL),
        if(list_unique([len(input_ids), len(attention_mask), len(labels)]) > 1, 'length_mismatch',
            NULL),
        if(len(input_ids) = 0, 'empty', NULL),
        if(len(input_ids) > 1024, 'too_long', NULL),
        if(len([x FOR x IN input_ids IF x IS NULL OR x NOT BETWEEN 0 AND 50256]) > 0, 'bad_id',
            NULL),
        if(len([x FOR x IN attention_mask IF x IS NULL OR x NOT IN (0, 1)]) > 0, 'bad_mask', NULL),
        if(len([x FOR x IN labels IF x IS NULL OR (x != -100 AND x NOT BETWEEN 0 AND 50256)]) > 0,
           'bad_label', NULL)
    ]) AS problem
    FROM token_rows
)
WHERE problem IS NOT NULL
