-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT id_venta, origen, numero_pago, id_tipo_pago, fecha_pago, pago_total, saldo_pago_total,
       CAST(fecha_pago AS DATE) AS fecha_vence,
       CASE WHEN id_tipo_pago IS NULL THEN NULL ELSE id_tipo_pago IN (2, 3) END AS mensual
FROM tabla_pagos
