WITH entries AS (
    SELECT *, list_count([model_name, file_path, start_time::TEXT, end_time::TEXT, rmse::TEXT]) = 5
               AS whole
    FROM $metadata_entries
), counts AS (
    SELECT b.craft_id, count(*) FILTER (NOT b.whole) AS n_incomplete,
           count(*) FILTER (a.whole AND b.whole AND b.start_time != a.end_time - INTERVAL 1 HOUR)
               AS n_breaks,
           count(*) FILTER (a.whole AND b.whole AND a.model_name = b.model_name) AS n_same_model
    FROM entries b LEFT JOIN entries a ON a.craft_id = b.craft_id AND a.entry_no = b.entry_no - 1
    GROUP BY ALL
)
SELECT craft_id, documents.entries IS NOT NULL AS readable,
       len(documents.entries)::INT AS n_entries,
       if(readable, coalesce(n_incomplete, 0), NULL)::INT AS n_incomplete,
       if(readable, coalesce(n_breaks, 0), NULL)::INT AS n_breaks,
       if(readable, coalesce(n_same_model, 0), NULL)::INT AS n_same_model
FROM $metadata_documents AS documents LEFT JOIN counts USING (craft_id)
