-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, id_status_venta, CAST(fecha_movimiento AS DATE) AS fecha
FROM bitacora_venta
WHERE id_status_venta IN (3, 4)
