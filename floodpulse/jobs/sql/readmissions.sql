WITH judged AS (
    SELECT *,
        EXISTS (
            SELECT 1
            FROM $patient_stays AS other
            WHERE other.patient = stay.patient AND other.n_aih <> stay.n_aih
                AND stay.first_day - other.discharge BETWEEN 1 AND 30
        ) AS is_back
    FROM $patient_stays AS stay
)
SELECT $season(first_day) AS estacao_amazonica, count(*) AS stays, count(patient) AS linked_stays,
    count(*) FILTER (is_back) AS readmissions,
    readmissions / nullif(linked_stays, 0) AS readmission_share
FROM judged
GROUP BY 1
