-- Reference query (DuckDB SQL) for the job of the same name.
WITH parts AS (
  SELECT origen, id_usuario,
         regexp_replace(nombre, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS p1,
         regexp_replace(replace(apellido_paterno, '-', ''), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS p2,
         regexp_replace(replace(apellido_materno, '-', ''), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS p3
  FROM usuario
),
titled AS (
  SELECT origen, id_usuario,
         array_to_string(list_transform(range(1, length(p1) + 1), lambda i: CASE WHEN i = 1 OR contains(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '[](){}/|\<>!?@"^#$&~_,.:;*%+-', substr(p1, i - 1, 1)) THEN upper(substr(p1, i, 1)) ELSE lower(substr(p1, i, 1)) END), '') AS t1,
         array_to_string(list_transform(range(1, length(p2) + 1), lambda i: CASE WHEN i = 1 OR contains(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '[](){}/|\<>!?@"^#$&~_,.:;*%+-', substr(p2, i - 1, 1)) THEN upper(substr(p2, i, 1)) ELSE lower(substr(p2, i, 1)) END), '') AS t2,
         array_to_string(list_transform(range(1, length(p3) + 1), lambda i: CASE WHEN i = 1 OR contains(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '[](){}/|\<>!?@"^#$&~_,.:;*%+-', substr(p3, i - 1, 1)) THEN upper(substr(p3, i, 1)) ELSE lower(substr(p3, i, 1)) END), '') AS t3
  FROM parts
),
cleaned AS (
  SELECT origen, id_usuario,
         regexp_replace(regexp_replace(t1 || ' ' || t2 || ' ' || t3, 'Merida|\.|Miami|Cdmx|Dam|Interno|Externo', '', 'g'), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS asesor
  FROM titled
),
listed AS (
  SELECT DISTINCT 'nombres_vendedores' AS mapa, vendedor AS sugerencia FROM nombres_vendedores
  UNION ALL
  SELECT DISTINCT 'nombre_desarrollo', id_nombre_desarrollo FROM nombre_desarrollo
),
names AS (
  SELECT DISTINCT 'nombres_vendedores' AS mapa, asesor AS nombre FROM cleaned WHERE asesor IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'nombre_desarrollo', nombre_desarrollo FROM desarrollo WHERE nombre_desarrollo IS NOT NULL
),
unlisted AS (
  SELECT * FROM names n WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.mapa = n.mapa AND l.sugerencia = n.nombre)
),
pairs AS (
  SELECT u.mapa, u.nombre, l.sugerencia,
         levenshtein(trim(regexp_replace(strip_accents(lower(u.nombre)), '[ \t\n\v\f\r]+', ' ', 'g')),
                     trim(regexp_replace(strip_accents(lower(l.sugerencia)), '[ \t\n\v\f\r]+', ' ', 'g'))) AS distancia
  FROM unlisted u JOIN listed l ON l.mapa = u.mapa
),
closest AS (
  SELECT * FROM pairs WHERE distancia <= 3
  QUALIFY rank() OVER (PARTITION BY mapa, nombre ORDER BY distancia) = 1
)
SELECT u.mapa, u.nombre, c.sugerencia, CAST(c.distancia AS INTEGER) AS distancia
FROM unlisted u LEFT JOIN closest c ON c.mapa = u.mapa AND c.nombre = u.nombre
