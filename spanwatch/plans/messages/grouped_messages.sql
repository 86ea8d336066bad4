-- All messages as one group.
-- uses: flatten_messages
SELECT *, TIMESTAMP '1970-01-01' AS group_start FROM flatten_messages
