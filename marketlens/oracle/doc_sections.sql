WITH p AS (SELECT entry_id, string_split(body, chr(10) || '## ') AS parts FROM kb_entries WHERE kind = 'page'),
e AS (SELECT entry_id, parts[i] AS part, i - 1 AS section_no FROM p, range(2, len(parts) + 1) t(i)),
s AS (SELECT entry_id, section_no,
             CASE WHEN strpos(part, chr(10)) > 0 THEN part[1:strpos(part, chr(10)) - 1] ELSE part END AS t,
             CASE WHEN strpos(part, chr(10)) > 0 THEN part[strpos(part, chr(10)) + 1:] ELSE '' END AS b FROM e)
SELECT entry_id, CAST(section_no AS INTEGER) AS section_no, trim(regexp_replace(t, '^\s+|\s+$', '', 'g')) AS title,
       regexp_replace(b, '^\s+|\s+$', '', 'g') AS body,
       trim(regexp_replace(t, '^\s+|\s+$', '', 'g')) || ': ' || regexp_replace(b, '^\s+|\s+$', '', 'g') AS text
FROM s
