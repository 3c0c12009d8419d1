-- Each element of each file that is a JSON array.
SELECT file_id, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS record_index
FROM (SELECT file_id, json_extract(CASE WHEN json_valid(json_text) THEN json_text END, '$[*]') AS records
      FROM transaction_files)
