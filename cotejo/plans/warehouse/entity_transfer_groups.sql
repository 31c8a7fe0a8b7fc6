-- Every institution with the closure of the institutions that share funds with it.
WITH RECURSIVE listings AS (
    SELECT DISTINCT [tipo_entidad, codigo_entidad] AS institution, nullif(codigo_patrimonio, 1) AS fund
    FROM patrimonios_autonomos
    WHERE tipo_entidad IS NOT NULL AND codigo_entidad IS NOT NULL
), closure AS (
    SELECT institution AS origin, institution FROM listings
    UNION
    SELECT c.origin, theirs.institution
    FROM closure c JOIN listings ours USING (institution) JOIN listings theirs ON theirs.fund = ours.fund
)
SELECT origin[1] AS tipo_entidad, origin[2] AS codigo_entidad,
       min(institution)[1] AS group_type, min(institution)[2] AS group_code,
       count(DISTINCT institution) AS group_size, count(DISTINCT fund) AS group_funds
FROM closure JOIN listings USING (institution)
GROUP BY origin
