-- Reference query (DuckDB SQL) for the job of the same name.
WITH installments AS (
  SELECT origen, id_venta, CAST(fecha_pago AS DATE) AS fecha_vence, numero_pago, greatest(COALESCE(SUM(pago_total), 0), 0) AS monto
  FROM tabla_pagos WHERE fecha_pago IS NOT NULL
  GROUP BY ALL
),
capacity AS (
  SELECT *, SUM(monto) OVER (PARTITION BY origen, id_venta ORDER BY fecha_vence, numero_pago NULLS LAST ROWS UNBOUNDED PRECEDING) AS upto
  FROM installments
),
received AS (
  SELECT origen, id_venta, id_ingreso, monto_ingresado AS monto,
         SUM(monto_ingresado) OVER (PARTITION BY origen, id_venta ORDER BY id_ingreso ROWS UNBOUNDED PRECEDING) AS total
  FROM ingreso WHERE fecha_aprobacion IS NOT NULL AND monto_ingresado IS NOT NULL
),
paid AS (
  SELECT r.origen, r.id_venta, r.id_ingreso, r.monto, c.fecha_vence, c.numero_pago,
         least(greatest(r.total - c.upto + c.monto, 0), c.monto) - least(greatest(r.total - r.monto - c.upto + c.monto, 0), c.monto) AS aplicado
  FROM received r JOIN capacity c ON c.origen = r.origen AND c.id_venta = r.id_venta
),
rest AS (
  SELECT r.origen, r.id_venta, r.id_ingreso, NULL AS fecha_vence, NULL AS numero_pago,
         r.monto - COALESCE((SELECT SUM(p.aplicado) FROM paid p WHERE p.origen = r.origen AND p.id_ingreso = r.id_ingreso), 0) AS aplicado
  FROM received r
)
SELECT origen, id_venta, id_ingreso, fecha_vence, numero_pago, CAST(aplicado AS DECIMAL(28, 2)) AS aplicado FROM paid WHERE aplicado <> 0
UNION ALL
SELECT origen, id_venta, id_ingreso, fecha_vence, numero_pago, CAST(aplicado AS DECIMAL(28, 2)) FROM rest WHERE aplicado <> 0
