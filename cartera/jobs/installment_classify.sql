-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, numero_pago, CAST(fecha_pago AS DATE) AS fecha_vence, saldo_pago_total,
       CASE
         WHEN saldo_pago_total <> 0 AND CAST(fecha_pago AS DATE) < current_date THEN 'overdue'
         WHEN saldo_pago_total <> 0 AND CAST(fecha_pago AS DATE) >= current_date THEN 'upcoming'
       END AS clase
FROM tabla_pagos
