-- Incidents per jurisdiction plus a total row with jurisdiction NULL.
SELECT jurisdiction, COUNT(*) AS incidents FROM fct GROUP BY jurisdiction
UNION ALL
SELECT NULL AS jurisdiction, COUNT(*) AS incidents FROM fct
