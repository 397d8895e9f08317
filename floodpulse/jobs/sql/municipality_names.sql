SELECT codufmun, min(no_municipio) AS no_municipio
FROM $build_municipalities
WHERE no_municipio <> ''
GROUP BY codufmun
