SELECT * FROM $dated_admissions WHERE munic_res LIKE '13%'
