SELECT * EXCLUDE (coduf) FROM $facilities_by_state WHERE coduf = '13'
