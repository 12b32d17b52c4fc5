-- The latest conditions in the columns of the summary sheet.
-- uses: latest_conditions
SELECT station, tmax, tpres, tmin, hn24swe, NULL::double AS hn24, NULL::double AS rain24, hs, hsdelta,
    NULL::double AS ws, NULL::double AS wd, NULL::double AS std
FROM latest_conditions
