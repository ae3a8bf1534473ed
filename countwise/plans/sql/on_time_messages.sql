-- Protobuf messages that arrived before the minute of their publish time ended (UTC).
SELECT message_id, publish_time, arrival_time
FROM bus_messages
WHERE topic = 'numbers-pb' AND arrival_time < date_trunc('minute', publish_time) + INTERVAL 1 MINUTE
