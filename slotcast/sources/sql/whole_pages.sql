-- The recorder pages that were not cut short. Patterns suffice for XML as plain as the service's.
SELECT *, regexp_extract_all(body, '(?s)<RemoteRecorder>(.*?)</RemoteRecorder>', 1) AS elements
FROM landed_files
WHERE kind = 'recorder_page'
  AND regexp_matches(body, '(?s)<ListRecordersResponse>.*</ListRecordersResponse>\s*\z')
