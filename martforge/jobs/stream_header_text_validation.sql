-- with: quarantine_bad_header_text
SELECT * FROM quarantine_bad_header_text
