-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH late AS (
  SELECT DISTINCT origen, id_venta
  FROM tabla_pagos
  WHERE saldo_pago_total <> 0 AND CAST(fecha_pago AS DATE) < current_date
),
promise AS (
  SELECT origen, id_venta, MAX(CASE WHEN regexp_full_match(fecha_promesa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_promesa, '%Y-%m-%d') AS DATE) END) AS fecha_promesa
  FROM seguimiento
  GROUP BY origen, id_venta
)
SELECT v.origen, v.id_venta, CASE WHEN l.id_venta IS NOT NULL THEN p.fecha_promesa END AS fecha_promesa
FROM venta v
LEFT JOIN late l ON l.origen = v.origen AND l.id_venta = v.id_venta
LEFT JOIN promise p ON p.origen = v.origen AND p.id_venta = v.id_venta
WHERE v.status_venta IN (7, 8)
