-- The rows of `texts` with the number that their column `number_text` states, or null.
SELECT *,
    CASE WHEN regexp_full_match(number_text, ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *', 'i')
        THEN try_cast(trim(number_text) AS DOUBLE) END AS number
FROM texts
