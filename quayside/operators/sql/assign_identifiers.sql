WITH once AS (SELECT DISTINCT ON (movement_id) * FROM container_movements ORDER BY movement_id),
seq AS (SELECT *, row_number() OVER (ORDER BY movement_time NULLS LAST, movement_id) AS sequence_id FROM once),
units AS (SELECT unit_number, row_number() OVER (ORDER BY min(sequence_id)) AS n FROM seq
          WHERE unit_number IS NOT NULL GROUP BY unit_number)
SELECT s.movement_id, s.unit_number, s.sequence_id::BIGINT AS sequence_id,
       CASE WHEN s.unit_number IS NOT NULL THEN 'CONT_' || CASE WHEN u.n < 100000 THEN lpad(u.n::VARCHAR, 5, '0') ELSE u.n::VARCHAR END END AS container_id
FROM seq s LEFT JOIN units u ON s.unit_number = u.unit_number
