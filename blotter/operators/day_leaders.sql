-- needs: day_breakdowns, anomaly_signals
-- Per day, the top four jurisdictions, top five categories and top four signals.
SELECT day, kind, rank, name, count FROM day_breakdowns
WHERE (kind = 'jurisdiction' AND rank <= 4) OR (kind = 'category' AND rank <= 5)
UNION ALL
SELECT day, 'signal', rank, jurisdiction || '/' || offense_category, count FROM anomaly_signals WHERE rank <= 4
