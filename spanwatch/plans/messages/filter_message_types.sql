-- uses: flatten_messages
SELECT 'positions_only' AS setting, message_id, message_type, ship_id
FROM flatten_messages
WHERE message_type = 'PositionReport'
UNION ALL
SELECT 'skip_frequent', message_id, message_type, ship_id
FROM flatten_messages
WHERE message_type NOT IN (
  'PositionReport', 'UnknownMessage', 'DataLinkManagementMessage', 'StandardClassBPositionReport')
