WITH peaks AS (
    SELECT *,
        list_last([past FOR past IN history IF mean_production > 0
            AND past.total_producao_ap > greatest(1.5 * mean_production, 50)]) AS outpatient,
        list_last([past FOR past IN history IF mean_admissions > 0
            AND past.total_internacoes > greatest(1.5 * mean_admissions, 5)]) AS inpatient
    FROM $monitoring_with_history
)
SELECT cnes, competencia,
    outpatient.competencia AS production_peak_month,
    outpatient.total_producao_ap AS production_peak_volume,
    outpatient.procedimento_ap_predominante AS production_peak_procedure,
    inpatient.competencia AS admission_peak_month,
    inpatient.total_internacoes AS admission_peak_count,
    inpatient.diagnostico_predominante AS admission_peak_diagnosis,
    coalesce(mean_production > 50 AND total_producao_ap < mean_production / 2, false) AS abrupt_drop
FROM peaks
