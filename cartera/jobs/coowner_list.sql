-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH names AS (
  SELECT origen, id_venta,
         NULLIF(array_to_string(list_filter([trim(nombre), trim(apellido_p), trim(apellido_m)], lambda part: part <> ''), ' '), '') AS n
  FROM copropietario
),
lists AS (
  SELECT origen, id_venta, string_agg(n, ', ' ORDER BY n) AS copropietarios
  FROM names
  GROUP BY origen, id_venta
)
SELECT origen, id_venta, copropietarios FROM lists
