-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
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
)
SELECT origen, id_usuario, asesor FROM cleaned
