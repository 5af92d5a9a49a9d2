-- The data lines of the staged files, cut into fields.
SELECT feed, parse_filename(file_path) AS source_file, size_bytes AS source_file_size, line_text,
    [nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM staged_csv_lines JOIN landing_file_ledger USING (file_path)
WHERE regexp_matches(line_text, '[^\x00-\x20]')
QUALIFY line_number > min(line_number) OVER (PARTITION BY file_path)
