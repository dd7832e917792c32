WITH audited AS (
    SELECT *,
           coalesce(len(input_ids) = len(attention_mask) AND len(input_ids) = len(labels)
               AND len([x FOR x IN input_ids || attention_mask || labels IF x IS NULL]) = 0,
               false) AS sound,
           list_zip(input_ids, attention_mask, labels) AS slots,
           [if(id = 50256, -100, id) FOR id IN input_ids] AS rebuilt
    FROM token_rows
)
SELECT origin, count(*) AS examples, count(*) FILTER (NOT sound) AS skipped,
       sum(if(sound, len(input_ids), 0))::BIGINT AS positions,
       sum(if(sound, len([s FOR s IN slots IF s[1] = 50256 AND s[2] = 1]), 0))::BIGINT
           AS real_ends_masked,
       sum(if(sound, len([s FOR s IN slots IF s[3] = -100 AND s[1] NOT IN (50256, -100)]),
           0))::BIGINT
           AS masks_discarded,
       count(*) FILTER (sound AND rebuilt != labels) AS examples_changed,
       count(*) FILTER (sound AND len([x FOR x IN rebuilt[2:] IF x != -100]) = 0)
           AS examples_without_target
FROM audited GROUP BY origin
