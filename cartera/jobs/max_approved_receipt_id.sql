-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, MAX(id_ingreso) AS max_id_ingreso
FROM ingreso
WHERE fecha_aprobacion IS NOT NULL
GROUP BY origen, id_venta
