-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, numero_pago, id_tipo_pago, fecha_pago, pago_total, saldo_pago_total
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY origen, id_venta
    ORDER BY fecha_pago, numero_pago NULLS LAST, saldo_pago_total NULLS LAST, pago_total NULLS LAST, id_tipo_pago NULLS FIRST) AS rn
  FROM tabla_pagos
  WHERE saldo_pago_total <> 0 AND CAST(fecha_pago AS DATE) >= current_date
)
WHERE rn = 1
