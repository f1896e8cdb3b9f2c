-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT id_venta, origen, id_usuario, id_cliente, id_unidad, status_venta, fecha_cierre_venta,
       CASE WHEN regexp_full_match(fecha_cierre_venta, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_cierre_venta, '%Y-%m-%d') AS DATE) END AS fecha_contrato,
       precio_venta, total_pagado, cantidad_enganche, saldo_total, numero_pagos
FROM venta
