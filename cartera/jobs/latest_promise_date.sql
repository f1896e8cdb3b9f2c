-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, MAX(CASE WHEN regexp_full_match(fecha_promesa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_promesa, '%Y-%m-%d') AS DATE) END) AS fecha_promesa
FROM seguimiento
GROUP BY origen, id_venta
