-- uses: judged_entries
WITH counts AS (
  SELECT label,
    (SELECT count(*) FROM judged_entries WHERE outcome = label AND prediction = label) AS hits,
    (SELECT count(*) FROM judged_entries WHERE prediction = label) AS guesses,
    (SELECT count(*) FROM judged_entries WHERE outcome = label) AS support
  FROM (VALUES ('open'), ('closed')) labels(label)),
classes AS (
  SELECT label, hits / greatest(guesses, 1) AS precision_score,
    hits / greatest(support, 1) AS recall_score,
    if(hits = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score))
      AS f1_score,
    support
  FROM counts)
SELECT *, (SELECT sum(hits) / greatest(sum(support), 1) FROM counts) AS accuracy
FROM (
  FROM classes
  UNION ALL
  SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes
  UNION ALL
  SELECT 'weighted avg', sum(COLUMNS('_score') * support) / greatest(sum(support), 1),
    sum(support)::BIGINT
  FROM classes)
