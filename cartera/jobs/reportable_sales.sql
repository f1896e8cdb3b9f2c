-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, status_venta,
       CASE status_venta WHEN 7 THEN 'Finalizado' WHEN 8 THEN 'Finalizado y Liquidado' END AS estatus,
       CASE WHEN regexp_full_match(fecha_cierre_venta, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_cierre_venta, '%Y-%m-%d') AS DATE) END AS fecha_contrato,
       precio_venta, total_pagado, saldo_total
FROM venta
WHERE status_venta IN (7, 8)
