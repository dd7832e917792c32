SELECT example_id, epoch,
       row_number() OVER (
           PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || example_id), example_id
       ) - 1 AS pos,
       pos // 2 AS micro_batch,
       epoch * ((count(*) OVER (PARTITION BY epoch) + 7) // 8) + pos // 8 + 1 AS global_step
FROM (SELECT example_id, unnest([0, 1, 2]) AS epoch FROM code_files WHERE split = 'train')
