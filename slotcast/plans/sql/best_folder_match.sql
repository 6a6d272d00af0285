WITH terms AS (
    SELECT DISTINCT lower(trim(lecturer_ids, $blank)) AS term FROM event_feed WHERE term <> ''
)
SELECT term, CASE
           WHEN text IS NULL THEN 'none'
           WHEN text = term THEN 'exact'
           WHEN starts_with(text, term) THEN 'prefix'
           ELSE 'substring' END AS match_kind,
       folder_id, name AS folder_name
FROM terms
LEFT JOIN (SELECT *, lower(trim(name, $blank)) AS text FROM folders) ON contains(text, term)
QUALIFY row_number() OVER (PARTITION BY term ORDER BY match_kind, length(text), folder_id) = 1
