-- with: csv_base
SELECT file_name, line_no, line, reason FROM typed WHERE reason IS NOT NULL
