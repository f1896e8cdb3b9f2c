-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT v.origen, v.id_venta, CAST(SUM(t.saldo_pago_total) AS DECIMAL(28, 2)) AS acumulado_vencido
FROM venta v
JOIN tabla_pagos t ON t.origen = v.origen AND t.id_venta = v.id_venta
WHERE v.status_venta = 8
  AND t.saldo_pago_total <> 0
  AND CAST(t.fecha_pago AS DATE) < current_date
GROUP BY v.origen, v.id_venta
HAVING SUM(t.saldo_pago_total) <> 0
