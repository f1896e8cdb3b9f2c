-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_ingreso, id_venta, CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_ingreso, '%Y-%m-%d') AS DATE) END AS fecha_pagado, monto_ingresado
FROM ingreso
WHERE fecha_aprobacion IS NOT NULL
