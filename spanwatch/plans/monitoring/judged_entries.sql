-- The entries whose prediction and outcome are both known states.
SELECT * FROM bridge_predictions
WHERE prediction IN ('open', 'closed') AND outcome IN ('open', 'closed')
