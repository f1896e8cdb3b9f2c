-- Reference query (DuckDB SQL) for the job of the same name.
WITH RECURSIVE entries AS (
  SELECT origen, id_cliente,
         nullif(trim(regexp_replace(strip_accents(lower(concat_ws(' ', nombre, apellido_p, apellido_m))), '[ \t\n\v\f\r]+', ' ', 'g')), '') AS name,
         CASE WHEN length(regexp_replace(telefono_celular, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace(telefono_celular, '[^0-9]', '', 'g'), 10) END AS phone,
         nullif(regexp_replace(lower(correo_electronico), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), '') AS email
  FROM cliente
),
reached(origen, id_cliente, to_origen, to_id) AS (
  SELECT origen, id_cliente, origen, id_cliente FROM entries
  UNION
  SELECT r.origen, r.id_cliente, b.origen, b.id_cliente
  FROM reached r
  JOIN entries a ON a.origen = r.to_origen AND a.id_cliente = r.to_id
  JOIN entries b ON b.name = a.name AND (b.phone = a.phone OR b.email = a.email)
)
SELECT origen, id_cliente,
       min(struct_pack(o := to_origen, i := to_id)).o || ':' || min(struct_pack(o := to_origen, i := to_id)).i AS persona,
       count(*) AS entradas, count(DISTINCT to_origen) AS origenes
FROM reached
GROUP BY origen, id_cliente
