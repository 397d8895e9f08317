SELECT $stripped(co_municip) AS codufmun, $stripped(ds_nome) AS no_municipio, codufmun[1:2] AS coduf
FROM municipalities
WHERE co_municip IS NOT NULL AND ds_nome IS NOT NULL
