-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, MIN(CAST(fecha_movimiento AS DATE)) AS fecha_firma_contrato
FROM bitacora_venta
WHERE id_status_venta IN (3, 4) AND fecha_movimiento IS NOT NULL
GROUP BY origen, id_venta
