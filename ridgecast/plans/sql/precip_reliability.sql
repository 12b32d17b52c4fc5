-- uses: wet_day_cases
SELECT least(floor(value / 10), 9)::int AS bin, count(*) AS cases, avg(chance) AS mean_chance, avg(wet) AS wet_share,
    avg((chance - wet) ** 2) AS brier
FROM wet_day_cases
GROUP BY ALL
