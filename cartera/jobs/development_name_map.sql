-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT d.origen, d.id_desarrollo, d.nombre_desarrollo, n.marca, n.desarrollo, n.privada
FROM desarrollo d
LEFT JOIN nombre_desarrollo n ON n.id_nombre_desarrollo = d.nombre_desarrollo
