-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT v.origen, v.id_venta,
       (SELECT MIN(CAST(b.fecha_movimiento AS DATE)) FROM bitacora_venta b
        WHERE b.origen = v.origen AND b.id_venta = v.id_venta AND b.id_status_venta IN (3, 4)) AS fecha_firma_contrato
FROM venta v
WHERE v.status_venta IN (7, 8)
