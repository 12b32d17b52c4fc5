-- Each reply with its records as a list of JSON objects, or null if it is rejected.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::json AS document, json_extract(document, '$[*]') AS items,
        json_extract(document, '$.*') AS members, json_keys(document) AS names
    FROM telemetry_responses
)
SELECT * EXCLUDE (items, members, names),
    CASE WHEN status IS DISTINCT FROM 200 THEN NULL
        WHEN json_type(document) = 'ARRAY' AND len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
            THEN items
        WHEN json_type(document) = 'OBJECT' AND len(members) = len([
            member FOR member IN members
            IF json_type(member) = 'ARRAY' AND json_array_length(member) = json_array_length(members[1])
        ]) THEN [
            to_json(map(names, [json_extract(member, place) FOR member IN members]))
            FOR place IN range(coalesce(json_array_length(members[1]), 0)::bigint)
        ]
    END AS records
FROM parsed
