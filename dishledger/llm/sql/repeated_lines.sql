-- Each document without the lines of three-line windows that occurred earlier.
WITH split AS (
    SELECT doc_id, text, if(text <> '', string_split(text, chr(10)), []) AS lines
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM split
),
windows AS (
    SELECT doc_id, number, [line, lead(line) OVER onwards, lead(line, 2) OVER onwards] AS lines
    FROM numbered
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT doc_id, number
    FROM windows
    WHERE lines[3] IS NOT NULL AND regexp_matches(array_to_string(lines, ''), '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY lines ORDER BY doc_id, number) > 1
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY number) AS kept_text
    FROM numbered
    ANTI JOIN (SELECT doc_id, number + unnest([0, 1, 2]) AS number FROM later) USING (doc_id, number)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(lines) AS n_lines,
    len(lines) - coalesce(n_kept, 0) AS n_removed_lines,
    if(text IS NULL, NULL, coalesce(kept_text, '')) AS text
FROM split
LEFT JOIN kept USING (doc_id)
