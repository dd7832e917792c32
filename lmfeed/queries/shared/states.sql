-- states: the parsed state files. loss_entries: their history entries with a numeric loss.
states AS (
    SELECT path, run_id,
           if(json_valid(state_json), state_json, NULL)::JSON AS state,
           coalesce(json_type(state) = 'OBJECT', false) AS readable,
           if(json_type(state, '/global_step') LIKE '%BIGINT',
              try_cast(state ->> '/global_step' AS BIGINT), NULL) AS global_step,
           if(json_type(state, '/log_history') = 'ARRAY',
              json_extract(state, '$.log_history[*]'), NULL) AS history
    FROM trainer_states
),
loss_entries AS (
    SELECT path, run_id, global_step, place,
           if(json_type(entry, '/step') LIKE '%BIGINT',
              try_cast(entry ->> '/step' AS BIGINT), NULL) AS step,
           [if(json_type(entry, member) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast(entry ->> member AS DOUBLE), NULL)
            FOR member IN ['/loss', '/learning_rate', '/epoch']] AS numbers,
           numbers[1] AS loss, numbers[2] AS learning_rate, numbers[3] AS epoch
    FROM (SELECT path, run_id, global_step, generate_subscripts(history, 1) AS place,
                 unnest(history) AS entry FROM states)
    WHERE json_type(entry, '/loss') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
