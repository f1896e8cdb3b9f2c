-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH ranked AS (
  SELECT origen, id_venta, pago_total,
         row_number() OVER (
           PARTITION BY origen, id_venta
           ORDER BY numero_pago NULLS LAST, fecha_pago NULLS LAST, pago_total NULLS LAST) AS rn
  FROM tabla_pagos
  WHERE id_tipo_pago IN (2, 3)
)
SELECT v.origen, v.id_venta, r.pago_total AS mensualidad
FROM venta v
LEFT JOIN ranked r ON r.origen = v.origen AND r.id_venta = v.id_venta AND r.rn = 1
WHERE v.status_venta IN (7, 8)
