WITH leaders AS (
    SELECT doenca_hidrica_predominante AS waterborne_disease,
        procedimento_ap_predominante AS "procedure"
    FROM $build_monitoring
    WHERE estacao_amazonica = 'Vazante'
)
SELECT list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, label)::INTEGER AS place,
    label, count(*) AS facility_months
FROM leaders UNPIVOT (label FOR list_name IN (waterborne_disease, "procedure"))
WHERE label NOT IN ('None', 'N/A')
GROUP BY list_name, label
QUALIFY place <= if(list_name = 'procedure', 10, 5)
