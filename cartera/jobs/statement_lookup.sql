-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, id_cliente, status_venta
FROM venta
WHERE status_venta IN (7, 8)
