SELECT * EXCLUDE (extract_uf) FROM $marker_records
