-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH ranked AS (
  SELECT origen, id_venta, saldo_pago_total,
         row_number() OVER (
           PARTITION BY origen, id_venta
           ORDER BY fecha_pago, numero_pago NULLS LAST, saldo_pago_total) AS rn
  FROM tabla_pagos
  WHERE saldo_pago_total <> 0 AND CAST(fecha_pago AS DATE) >= current_date
)
SELECT s.origen, s.id_venta, COALESCE(r.saldo_pago_total, 0) AS saldo_siguiente
FROM (SELECT DISTINCT origen, id_venta FROM tabla_pagos) s
LEFT JOIN ranked r ON r.origen = s.origen AND r.id_venta = s.id_venta AND r.rn = 1
