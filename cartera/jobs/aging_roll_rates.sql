-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH due AS (
  SELECT p.origen, p.id_venta, CAST(p.fecha_pago AS DATE) AS dia, COALESCE(SUM(p.pago_total), 0) AS monto
  FROM tabla_pagos p JOIN venta v ON v.origen = p.origen AND v.id_venta = p.id_venta AND v.status_venta IN (7, 8)
  WHERE p.fecha_pago IS NOT NULL
  GROUP BY ALL
),
owed AS (
  SELECT *, SUM(monto) OVER (PARTITION BY origen, id_venta ORDER BY dia) AS total FROM due
),
paid AS (
  SELECT origen, id_venta, CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_ingreso AS DATE) END AS dia, monto_ingresado AS monto
  FROM ingreso WHERE fecha_aprobacion IS NOT NULL
),
cuts AS (
  SELECT o.origen, o.id_venta, CAST(m.mes AS DATE) AS mes
  FROM (SELECT origen, id_venta, min(dia) AS dia FROM owed GROUP BY ALL) o,
       generate_series(date_trunc('month', o.dia) + INTERVAL 1 MONTH, date_trunc('month', current_date), INTERVAL 1 MONTH) m(mes)
),
received AS (
  SELECT c.origen, c.id_venta, c.mes, COALESCE(SUM(p.monto), 0) AS total
  FROM cuts c LEFT JOIN paid p ON p.origen = c.origen AND p.id_venta = c.id_venta AND p.dia < c.mes
  GROUP BY ALL
),
late AS (
  SELECT r.origen, r.id_venta, r.mes, date_diff('day', min(o.dia), r.mes) AS dias
  FROM received r LEFT JOIN owed o ON o.origen = r.origen AND o.id_venta = r.id_venta AND o.dia < r.mes AND o.total > r.total
  GROUP BY r.origen, r.id_venta, r.mes
),
states AS (
  SELECT *, CASE WHEN dias IS NULL THEN 'al corriente' WHEN dias <= 30 THEN '1-30' WHEN dias <= 60 THEN '31-60' WHEN dias <= 90 THEN '61-90' ELSE '90+' END AS tramo
  FROM late
)
SELECT a.origen, a.mes, a.tramo AS tramo_inicio, b.tramo AS tramo_fin, count(*) AS ventas
FROM states a JOIN states b ON b.origen = a.origen AND b.id_venta = a.id_venta AND b.mes = a.mes + INTERVAL 1 MONTH
GROUP BY ALL
