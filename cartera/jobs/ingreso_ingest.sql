-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT id_ingreso, origen, id_venta, fecha_ingreso, monto_ingresado, fecha_aprobacion,
       CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_ingreso, '%Y-%m-%d') AS DATE) END AS fecha_pagado,
       CASE WHEN regexp_full_match(fecha_aprobacion, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_aprobacion, '%Y-%m-%d') AS DATE) END AS fecha_aprobado,
       fecha_aprobacion IS NOT NULL AS aprobado
FROM ingreso
