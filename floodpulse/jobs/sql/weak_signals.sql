SELECT cnes, competencia, sinais_fracos FROM $admission_months_by_state WHERE coduf = '13'
