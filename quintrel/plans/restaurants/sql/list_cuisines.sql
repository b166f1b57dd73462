SELECT cuisine, count(*) AS restaurants FROM restaurants WHERE cuisine IS NOT NULL GROUP BY cuisine
