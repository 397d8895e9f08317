SELECT * EXCLUDE (coduf) FROM $all_states_monitoring WHERE coduf = '13'
