WITH entries AS (
    SELECT craft_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM $metadata_documents
), timed AS (
    SELECT *, [
        if(strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t AND length(t) = 19
            AND t >= '0001',
           try_cast(t AS TIMESTAMP), NULL)
        FOR t IN [entry ->> 'start_time', entry ->> 'end_time']
    ] AS times
    FROM entries
)
SELECT craft_id, entry_no, entry ->> 'model_name' AS model_name, entry ->> 'file_path' AS file_path,
       times[1] AS start_time, times[2] AS end_time,
       if(json_type(entry, 'rmse') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              AND isfinite(try_cast(entry ->> 'rmse' AS DOUBLE)),
          try_cast(entry ->> 'rmse' AS DOUBLE), NULL) AS rmse
FROM timed
