SELECT * FROM parsed
