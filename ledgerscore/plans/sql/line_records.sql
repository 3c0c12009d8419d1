-- Each line that is not blank, with its record if it is exactly one JSON object.
SELECT file_id, line_text,
    CASE WHEN json_type(CASE WHEN json_valid(line_text) THEN line_text END) = 'OBJECT'
        THEN line_text END::JSON AS record
FROM transaction_lines WHERE trim(line_text, E' \t') <> ''
