-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH last AS (
  SELECT i.origen, i.id_venta, i.monto_ingresado, CASE WHEN regexp_full_match(i.fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(i.fecha_ingreso, '%Y-%m-%d') AS DATE) END AS paid
  FROM ingreso i
  WHERE i.fecha_aprobacion IS NOT NULL
    AND i.id_ingreso = (
      SELECT MAX(j.id_ingreso) FROM ingreso j
      WHERE j.origen = i.origen AND j.id_venta = i.id_venta AND j.fecha_aprobacion IS NOT NULL)
)
SELECT v.origen, v.id_venta,
       CASE
         WHEN l.id_venta IS NULL THEN NULL
         WHEN year(l.paid) = year(current_date) AND month(l.paid) = month(current_date) THEN l.monto_ingresado
         ELSE 0
       END AS cobrado
FROM venta v
LEFT JOIN last l ON l.origen = v.origen AND l.id_venta = v.id_venta
WHERE v.status_venta IN (7, 8)
