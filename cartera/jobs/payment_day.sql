-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT v.origen, v.id_venta, m.dia_pago
FROM venta v
LEFT JOIN (
  SELECT origen, id_venta, MAX(day(fecha_pago)) AS dia_pago
  FROM tabla_pagos
  WHERE id_tipo_pago IN (2, 3)
  GROUP BY origen, id_venta
) m ON m.origen = v.origen AND m.id_venta = v.id_venta
WHERE v.status_venta IN (7, 8)
