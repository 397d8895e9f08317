WITH RECURSIVE links AS (
    SELECT cnes, munic_res
    FROM $build_admissions
    WHERE cnes IS NOT NULL
    GROUP BY cnes, munic_res
    QUALIFY count(*) >= 5 AND 10 * count(*) >= sum(count(*)) OVER (PARTITION BY cnes)
), neighbours AS (
    SELECT DISTINCT here.munic_res, there.munic_res AS neighbour
    FROM links AS here JOIN links AS there USING (cnes)
), reached AS (
    SELECT DISTINCT munic_res, munic_res AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (munic_res)
), regions AS (
    SELECT munic_res, min(origin) AS region_code FROM reached GROUP BY munic_res
)
SELECT DISTINCT cnes, region_code,
    count(DISTINCT cnes) OVER (PARTITION BY region_code) AS region_facilities,
    count(DISTINCT munic_res) OVER (PARTITION BY region_code) AS region_municipalities
FROM links JOIN regions USING (munic_res)
