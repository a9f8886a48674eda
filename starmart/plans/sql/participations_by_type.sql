SELECT titleType, count(*) AS participations FROM fact_participations GROUP BY titleType
