WITH taken AS (
    SELECT fiscal_year, coalesce(region_name, 'unknown') AS area,
        coalesce(scenario, 'unknown') AS story, pv_gdp, NGDPD
    FROM panel
    JOIN debt_burden USING (entity_id, fiscal_year)
    LEFT JOIN economies USING (economy_id)
    WHERE NOT is_history AND pv_gdp IS NOT NULL AND NGDPD > 0)
SELECT fiscal_year,
    CASE grouping(area, story) WHEN 0 THEN 'region_scenario' WHEN 1 THEN 'region' ELSE 'all' END
        AS breakdown,
    coalesce(area, 'all') AS region_name, coalesce(story, 'all') AS scenario,
    count(*) AS entity_count, avg(pv_gdp) AS mean_pv_gdp,
    sum(pv_gdp * NGDPD) / sum(NGDPD) AS weighted_pv_gdp, max(pv_gdp) AS max_pv_gdp
FROM taken GROUP BY fiscal_year, ROLLUP (area, story)
