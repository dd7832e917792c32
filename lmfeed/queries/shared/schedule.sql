-- schedule: two epochs over the train split, four examples to a step.
schedule AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || example_id), example_id
           ) - 1 AS pos,
           epoch * ((count(*) OVER (PARTITION BY epoch) + 3) // 4) + pos // 4 + 1 AS global_step
    FROM (
        SELECT example_id, repo_name, file_path, lang, unnest([0, 1]) AS epoch
        FROM code_files WHERE split = 'train'
    )
)
