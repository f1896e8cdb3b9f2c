-- Reference query (DuckDB SQL) for the job of the same name.
WITH moves AS (
  SELECT origen, id_venta, CAST(fecha_pago AS DATE) AS fecha, 'cargo' AS movimiento, CAST(numero_pago AS BIGINT) AS numero, pago_total AS monto, pago_total AS efecto
  FROM tabla_pagos
  UNION ALL
  SELECT origen, id_venta, CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_ingreso AS DATE) END,
         'abono', id_ingreso, monto_ingresado, -monto_ingresado
  FROM ingreso WHERE fecha_aprobacion IS NOT NULL
)
SELECT m.origen, m.id_venta, m.fecha, m.movimiento, m.numero, m.monto,
       CASE WHEN m.fecha IS NOT NULL THEN CAST(COALESCE(SUM(m.efecto) OVER (PARTITION BY m.origen, m.id_venta ORDER BY m.fecha NULLS LAST), 0) AS DECIMAL(28, 2)) END AS saldo
FROM moves m JOIN venta v ON v.origen = m.origen AND v.id_venta = m.id_venta AND v.status_venta IN (7, 8)
