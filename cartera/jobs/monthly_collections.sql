-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT i.origen,
       d.nombre_desarrollo,
       date_trunc('month', CASE WHEN regexp_full_match(i.fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                THEN CAST(try_strptime(i.fecha_ingreso, '%Y-%m-%d') AS DATE) END)::DATE AS mes,
       COUNT(*) AS ingresos,
       CAST(SUM(i.monto_ingresado) AS DECIMAL(28, 2)) AS monto_ingresado
FROM ingreso i
LEFT JOIN venta v ON v.origen = i.origen AND v.id_venta = i.id_venta
LEFT JOIN unidades u ON u.origen = v.origen AND u.id_unidad = v.id_unidad
LEFT JOIN desarrollo d ON d.origen = u.origen AND d.id_desarrollo = u.id_desarrollo
WHERE i.fecha_aprobacion IS NOT NULL
GROUP BY ALL
