-- Grid validation counts per grade (DuckDB), for checking the Spark job.
WITH typed AS (
    SELECT grade, id, srid,
           CASE substr(hex(geometry), 1, 2)
               WHEN '01' THEN substr(hex(geometry), 9, 2) || substr(hex(geometry), 7, 2)
                              || substr(hex(geometry), 5, 2) || substr(hex(geometry), 3, 2)
               WHEN '00' THEN substr(hex(geometry), 3, 8)
           END AS type_hex
    FROM grid_cells
), counted AS (
    SELECT grade,
           count(*) AS celulas,
           count(*) FILTER (WHERE srid IS NULL) AS sem_srid,
           count(*) FILTER (WHERE id IS NULL) AS ids_nulos,
           count(id) - count(DISTINCT id) AS ids_duplicados,
           count(*) FILTER (WHERE coalesce(type_hex NOT IN ('00000003', '00000006'), true)) AS geometrias_nao_poligonais
    FROM typed
    GROUP BY grade
)
SELECT *, (sem_srid = 0 AND ids_nulos = 0 AND ids_duplicados = 0 AND geometrias_nao_poligonais = 0) AS valida
FROM counted
