-- Every entry with the instants of its two texts, null where unreadable.
SELECT * EXCLUDE ends, ends[1] AS window_start, ends[2] AS window_end
FROM (
  SELECT *, [
    CASE WHEN regexp_full_match(t,
        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6} [+-]([01]\d|2[0-3])[0-5]\d')
      AND NOT starts_with(t, '0000')
    THEN try_cast(left(t, 26) AS TIMESTAMP) - to_minutes(
      if(t[-5] = '-', -1, 1) * (try_cast(t[-4:-3] AS INT) * 60 + try_cast(t[-2:] AS INT)))
    END FOR t IN [datetime_from, datetime_to]] AS ends
  FROM bridge_predictions)
