-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT v.origen, v.id_venta,
       CASE
         WHEN EXISTS (SELECT 1 FROM nombre_desarrollo n
                      WHERE n.id_nombre_desarrollo = d.nombre_desarrollo AND n.desarrollo = 'Brisa Dorada')
         THEN d.nombre_desarrollo || ' ' || u.numero_unidad || ' ' || u.numero_etapa
         ELSE d.nombre_desarrollo || ' ' || u.numero_unidad
       END AS id
FROM venta v
LEFT JOIN unidades u ON u.origen = v.origen AND u.id_unidad = v.id_unidad
LEFT JOIN desarrollo d ON d.origen = u.origen AND d.id_desarrollo = u.id_desarrollo
WHERE v.status_venta IN (7, 8)
