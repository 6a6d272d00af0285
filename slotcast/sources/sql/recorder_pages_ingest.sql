-- uses: whole_pages
WITH listed AS (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::int AS position
    FROM whole_pages
), cut AS (
    SELECT *, regexp_replace(element, '(?s)<Devices>.*</Devices>', '') AS own,
           regexp_extract_all(
               element, '(?s)<RemoteRecorderDevice>(.*?)</RemoteRecorderDevice>', 1) AS parts
    FROM listed
), decoded AS (
    SELECT *, [
        map(regexp_extract_all(part, '<(\w+)>([^<]*)</', 1),
            [replace(replace(replace(text, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
             FOR text IN regexp_extract_all(part, '<(\w+)>([^<]*)</', 2)])
        FOR part IN [own] || parts] AS texts
    FROM cut
)
SELECT file_id, position, site, fetched_utc, page_number, texts[1]['Id'] AS recorder_id,
       texts[1]['Name'] AS name, texts[1]['ExternalId'] AS external_id,
       texts[1]['MachineIP'] AS machine_ip, texts[1]['State'] AS state,
       CASE WHEN element <> own THEN [
           {device_type: d['DeviceType'], is_capturing: d['IsCapturing']::boolean, name: d['Name']}
           FOR d IN texts[2:]] END AS devices
FROM decoded
