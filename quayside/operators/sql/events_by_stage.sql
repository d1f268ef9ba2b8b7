SELECT event_type, count(*) AS events FROM parsed WHERE event_type IS NOT NULL GROUP BY 1
