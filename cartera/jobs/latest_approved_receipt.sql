-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, id_ingreso, CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_ingreso, '%Y-%m-%d') AS DATE) END AS fecha_ultimo_ingreso, monto_ingresado AS monto_ultimo_ingreso
FROM (
  SELECT *, row_number() OVER (PARTITION BY origen, id_venta ORDER BY id_ingreso DESC) AS rn
  FROM ingreso
  WHERE fecha_aprobacion IS NOT NULL
)
WHERE rn = 1
