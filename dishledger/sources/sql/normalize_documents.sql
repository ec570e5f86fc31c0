-- uses: exported_documents
-- Dates are replaced one by one, each only if it casts to a time.
WITH patterns AS (
    SELECT '\{\s*"\$oid"\s*:\s*("([^"\\]|\\.)*")\s*\}' AS wrapped_id,
           '\{\s*"\$date"\s*:\s*"(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d)(\.\d+)?Z"\s*\}'
               AS wrapped_date
), found AS (
    SELECT collection, seq,
           regexp_replace(doc, wrapped_id, '\1', 'g') AS without_ids,
           len(regexp_extract_all(doc, wrapped_id)) AS ids,
           [wrapper FOR wrapper IN regexp_extract_all(doc, wrapped_date)
            IF try_cast(split_part(wrapper, '"', 4) AS TIMESTAMP) IS NOT NULL] AS dates
    FROM exported_documents, patterns
    WHERE body IS NOT NULL
)
SELECT collection, seq,
       list_reduce([without_ids] || dates, lambda text, wrapper: replace(
           text, wrapper, '"' || replace(split_part(wrapper, '"', 4)[:19], 'T', ' ') || '"'
       )) AS normalized,
       ids::INTEGER AS ids_converted,
       len(dates)::INTEGER AS dates_converted
FROM found
