-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH figures AS (
WITH rows AS (
  SELECT origen, id_venta, numero_pago, fecha_pago, pago_total, saldo_pago_total,
         CAST(fecha_pago AS DATE) AS due,
         saldo_pago_total <> 0 AND CAST(fecha_pago AS DATE) < current_date AS overdue,
         saldo_pago_total <> 0 AND CAST(fecha_pago AS DATE) >= current_date AS upcoming
  FROM tabla_pagos
),
per_sale AS (
  SELECT origen, id_venta,
         MIN(due) FILTER (WHERE overdue) AS primera_fecha_vencido,
         COALESCE(SUM(saldo_pago_total) FILTER (WHERE overdue), 0) AS acumulado_vencido,
         COALESCE(SUM(pago_total) FILTER (WHERE overdue), 0) AS pago_vencido_total,
         MIN(due) FILTER (WHERE upcoming) AS fecha_proximo_pago,
         MIN(numero_pago) FILTER (WHERE upcoming) AS numero_pago
  FROM rows
  GROUP BY origen, id_venta
),
next_row AS (
  SELECT origen, id_venta, saldo_pago_total AS saldo_siguiente
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY origen, id_venta
      ORDER BY fecha_pago, numero_pago NULLS LAST, saldo_pago_total) AS rn
    FROM rows WHERE upcoming
  ) WHERE rn = 1
),
figures AS (
  SELECT v.origen, v.id_venta,
         p.primera_fecha_vencido,
         CAST(date_diff('day', p.primera_fecha_vencido, current_date) AS INTEGER) AS dias_atrasado,
         CAST(p.acumulado_vencido AS DECIMAL(28, 2)) AS acumulado_vencido,
         CAST(p.pago_vencido_total AS DECIMAL(28, 2)) AS pago_vencido_total,
         p.fecha_proximo_pago,
         p.numero_pago,
         CAST(p.acumulado_vencido + COALESCE(n.saldo_siguiente, 0) AS DECIMAL(28, 2)) AS total_requerido
  FROM venta v
  LEFT JOIN per_sale p ON p.origen = v.origen AND p.id_venta = v.id_venta
  LEFT JOIN next_row n ON n.origen = v.origen AND n.id_venta = v.id_venta
  WHERE v.status_venta IN (7, 8)
)
SELECT origen, id_venta, primera_fecha_vencido, dias_atrasado, acumulado_vencido, pago_vencido_total,
       fecha_proximo_pago, numero_pago, total_requerido
FROM figures
)
SELECT v.origen, v.id_usuario,
       COUNT(*) AS ventas,
       CAST(SUM(v.saldo_total) AS DECIMAL(28, 2)) AS saldo_total,
       CAST(SUM(f.acumulado_vencido) AS DECIMAL(28, 2)) AS acumulado_vencido,
       CAST(SUM(f.total_requerido) AS DECIMAL(28, 2)) AS total_requerido,
       COUNT(f.dias_atrasado) AS ventas_en_atraso
FROM venta v
JOIN figures f ON f.origen = v.origen AND f.id_venta = v.id_venta
GROUP BY v.origen, v.id_usuario
