-- uses: events_csv_ingest
SELECT e.*, start_time AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' AS start_utc,
       finish_time AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' AS finish_utc
FROM events_csv_ingest e JOIN landed_files USING (file_id)
WHERE status = 'ok'
  AND start_utc BETWEEN TIMESTAMP '2024-04-09 08:00:00' AND TIMESTAMP '2024-04-10 08:00:00'
QUALIFY row_number() OVER (
    PARTITION BY set_id, slot_id, start_time ORDER BY fetched_utc DESC, file_id DESC,
        line_no DESC) = 1
