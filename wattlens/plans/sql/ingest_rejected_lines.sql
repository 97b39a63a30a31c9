-- Export lines the ingest rejects, with the first failing check.
SELECT file_id, line_no, meter_id, line, reason FROM export_lines_parsed WHERE reason IS NOT NULL
