-- Patterns stand in for an XML parser, which holds for listings without prefixes, comments or entities in names.
WITH pieces AS (
    SELECT doc_id, run_date, piece, place
    FROM capability_docs, unnest(string_split(body, '<Layer')) WITH ORDINALITY AS cut(piece, place)
    WHERE regexp_matches(body, '</WMS_Capabilities>\s*$') AND contains(piece, '<Dimension name="time"')
), listed AS (
    SELECT doc_id, run_date, regexp_extract(piece, '<Name>\s*([^<]*?)\s*</Name>', 1) AS layer,
        regexp_extract(piece, '<Dimension name="time"[^>]*>\s*([^<,]*?)\s*[<,]', 1) AS extent
    FROM pieces
    QUALIFY row_number() OVER (PARTITION BY doc_id, layer ORDER BY place) = 1
), split AS (
    SELECT *, regexp_extract(extent, '^(.{19})Z/(.{19})Z/P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?)?$',
        ['since', 'until', 'days', 'hours', 'minutes']) AS part
    FROM listed
), axes AS (
    SELECT doc_id, layer, try_cast(part.since AS timestamp) AS start_time,
        try_cast(part.until AS timestamp) AS end_time,
        concat('0', part.days)::bigint * 1440 + concat('0', part.hours)::bigint * 60
            + concat('0', part.minutes)::bigint AS step_minutes
    FROM split
    WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND step_minutes > 0
)
SELECT doc_id, layer, run_date, extent, start_time, end_time, step_minutes,
    if(end_time < start_time, 1, ceil(epoch(end_time - start_time) / 60 / step_minutes) + 1)::bigint AS steps
FROM listed LEFT JOIN axes USING (doc_id, layer)
