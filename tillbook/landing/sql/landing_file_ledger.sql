SELECT file_path, split_part(file_path, '/', 1) AS feed,
    nullif(regexp_extract(file_path, 'BATCH_[0-9A-F]{16}'), '') AS batch_id,
    sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
    sha256(string_agg(line_text || chr(10), '' ORDER BY line_number)) AS sha256,
    greatest(count() FILTER (regexp_matches(line_text, '[^\x00-\x20]')) - 1, 0) AS data_rows
FROM staged_csv_lines
GROUP BY file_path
