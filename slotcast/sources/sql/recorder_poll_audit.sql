-- uses: whole_pages, recorder_pages_ingest
WITH readable AS (
    SELECT file_id, site, fetched_utc, page_number,
           try_cast(regexp_extract(body, '<TotalResultCount>(-?[0-9]+)<', 1) AS bigint) AS stated
    FROM whole_pages
    WHERE page_number IS NOT NULL AND stated IS NOT NULL
), pages AS (
    SELECT * FROM readable
    QUALIFY file_id = max(file_id) OVER (PARTITION BY site, fetched_utc, page_number)
), contents AS (
    SELECT p.site, p.fetched_utc, max(stated) AS total, list(DISTINCT p.page_number) AS numbers,
           count(r.position) AS n_listed, count(DISTINCT r.recorder_id) AS n_distinct
    FROM pages p LEFT JOIN recorder_pages_ingest r USING (file_id)
    GROUP BY ALL
), polls AS (
    SELECT site, fetched_utc,
           count(*) FILTER (file_id NOT IN (SELECT file_id FROM readable)) AS unreadable_files
    FROM landed_files WHERE kind = 'recorder_page'
    GROUP BY site, fetched_utc
)
SELECT site, fetched_utc, unreadable_files, total, ceil(total / 25)::bigint AS expected_pages,
       len([n FOR n IN range(expected_pages) IF NOT list_contains(numbers, n)]) AS missing_pages,
       coalesce(n_listed, 0) AS listed, coalesce(n_distinct, 0) AS distinct_recorders,
       (missing_pages = 0 AND n_listed = total AND n_distinct = total) IS TRUE AS complete
FROM polls LEFT JOIN contents USING (site, fetched_utc)
