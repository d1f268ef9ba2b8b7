SELECT status, count(*) AS events FROM parsed WHERE status IS NOT NULL GROUP BY 1
