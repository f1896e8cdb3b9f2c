-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, numero_pago, CAST(fecha_pago AS DATE) AS fecha_vence, pago_total, saldo_pago_total
FROM tabla_pagos
WHERE id_tipo_pago IN (2, 3)
