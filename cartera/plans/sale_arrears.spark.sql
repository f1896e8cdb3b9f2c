-- Arrears of each reportable sale as of :as_of, in Spark SQL.
-- Tables are referenced by their names in braces; run it with cartera.sources.tables.sql_file_query.
WITH schedule AS (
  SELECT
    origen,
    id_venta,
    numero_pago,
    fecha_pago,
    pago_total,
    saldo_pago_total,
    saldo_pago_total <> 0 AND to_date(fecha_pago) < :as_of AS overdue,
    saldo_pago_total <> 0 AND to_date(fecha_pago) >= :as_of AS upcoming
  FROM {tabla_pagos}
),
per_sale AS (
  SELECT
    origen,
    id_venta,
    min(CASE WHEN overdue THEN to_date(fecha_pago) END) AS primera_fecha_vencido,
    CAST(coalesce(sum(CASE WHEN overdue THEN saldo_pago_total END), 0) AS DECIMAL(28, 2)) AS acumulado_vencido,
    CAST(coalesce(sum(CASE WHEN overdue THEN pago_total END), 0) AS DECIMAL(28, 2)) AS pago_vencido_total,
    min(CASE WHEN upcoming THEN to_date(fecha_pago) END) AS fecha_proximo_pago,
    min(CASE WHEN upcoming THEN numero_pago END) AS numero_pago,
    min_by(
      saldo_pago_total,
      CASE WHEN upcoming THEN struct(fecha_pago, numero_pago IS NULL, numero_pago, saldo_pago_total) END
    ) AS saldo_siguiente
  FROM schedule
  GROUP BY origen, id_venta
)
SELECT
  v.origen,
  v.id_venta,
  s.primera_fecha_vencido,
  CAST(datediff(:as_of, s.primera_fecha_vencido) AS INT) AS dias_atrasado,
  s.acumulado_vencido,
  s.pago_vencido_total,
  s.fecha_proximo_pago,
  s.numero_pago,
  CAST(s.acumulado_vencido + coalesce(s.saldo_siguiente, 0) AS DECIMAL(28, 2)) AS total_requerido
FROM {venta} AS v
LEFT JOIN per_sale AS s
  ON s.origen = v.origen AND s.id_venta = v.id_venta
WHERE v.status_venta IN (7, 8)
