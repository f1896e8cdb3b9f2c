-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH dated AS (
  SELECT origen, id_venta, CASE WHEN regexp_full_match(fecha_cierre_venta, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_cierre_venta, '%Y-%m-%d') AS DATE) END AS fecha_contrato
  FROM venta WHERE status_venta IN (7, 8)
)
SELECT origen, id_venta, fecha_contrato FROM dated
WHERE month(fecha_contrato) = month(current_date)
