-- The lines of a report, with both styles of label.
SELECT layer, daily_rule, stat, (row_number() OVER (ORDER BY ordinal, layer, place))::int AS position,
    description || wording AS described, layer || if(wording = '', '', '_' || stat) AS named
FROM model_layers JOIN (VALUES
    ('min_max', 1, 'min', ' Min'), ('min_max', 2, 'max', ' Max'), ('mean', 1, 'mean', ' Mean'),
    ('total', 1, 'total', ' Total'), ('snow_depth', 1, '5%', ' 5%'), ('snow_depth', 2, '10%', ' 10%'),
    ('wind_direction', 1, 'mode', ''), ('wind_class', 1, 'mode', ''), ('snapshot', 1, 'snapshot', '')
) AS stats(daily_rule, place, stat, wording) USING (daily_rule)
