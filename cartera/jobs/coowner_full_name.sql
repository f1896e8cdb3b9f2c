-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta,
       NULLIF(array_to_string(list_filter([trim(nombre), trim(apellido_p), trim(apellido_m)], lambda part: part <> ''), ' '), '') AS nombre_completo
FROM copropietario
