-- Each run's latest summary, cut into fields with the separator after each, and checked field by field.
WITH located AS (
    SELECT *, regexp_extract(replace(ruta, '\', '/'), 'F-([0-9]+)/([0-9]{4})/([0-9]{2})_[^/]+/([0-9]{2})/Summary\.txt$',
                             ['report', 'y', 'm', 'd']) AS part,
           try_cast(part['report'] AS INT) AS formato,
           try_cast(nullif(part['y'], '0000') || '-' || part['m'] || '-' || part['d'] AS DATE) AS run_date,
           regexp_replace(contenido, '^\x{FEFF}?(\r?\n)*', '') || chr(10) AS body
    FROM resumenes
    WHERE formato IS NOT NULL AND run_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY formato, run_date ORDER BY escrito_en DESC, archivo_id DESC) = 1
), cut AS (
    SELECT *, regexp_extract_all(body, '("([^"]|"")*"|([^"|\n][^|\n]*?)??)(\||(\r?\n)+)') AS pieces FROM located
), split AS (
    SELECT *, [regexp_replace(piece, '(\||(\r?\n)+)$', '') FOR piece IN pieces] AS raws FROM cut
), unquoted AS (
    SELECT *, [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) FOR raw IN raws] AS fields FROM split
), judged AS (
    SELECT *, CASE WHEN (
               array_to_string(pieces, '') = body
               AND array_to_string([piece[-1] FOR piece IN pieces], '') = repeat('||' || chr(10), 4)
               AND [lower(name) FOR name IN fields[1:3]] = ['observacion', 'cantidad', 'ruta']
               AND list_bool_and([regexp_full_match(fields[n], '[0-9]+(\.0)?') FOR n IN [5, 8, 11]])
           ) IS NOT TRUE THEN 'unreadable' WHEN fields[5]::DOUBLE = 0 THEN 'clean' ELSE 'differences' END AS outcome
    FROM unquoted
)
SELECT formato, run_date, outcome,
       CASE WHEN outcome <> 'unreadable' THEN try_cast(fields[5] AS BIGINT) END AS mismatched_keys,
       CASE WHEN outcome = 'differences'
            THEN array_to_string([fields[n - 1] || ': ' || fields[n]::HUGEINT FOR n IN [5, 8, 11]], '; ')
       END AS figures,
       CASE WHEN outcome = 'differences' THEN len([n FOR n IN [6, 9, 12] IF fields[n] <> ''])::INT END AS attachments
FROM judged
