-- with: record_load
SELECT * FROM record_load
