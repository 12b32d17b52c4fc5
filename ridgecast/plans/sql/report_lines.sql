-- Daily figures with one row per measure and one column per day.
PIVOT (SELECT *, printf('day_%02d', day - run_date) AS heading FROM daily_figures)
ON heading IN (
    day_00, day_01, day_02, day_03, day_04, day_05, day_06, day_07,
    day_08, day_09, day_10, day_11, day_12, day_13, day_14, day_15
)
USING max(cell)
GROUP BY run_date, station, position, described, named
