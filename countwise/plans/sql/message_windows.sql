-- The one-minute window of arrival of every protobuf message (UTC).
SELECT message_id, arrival_time, date_trunc('minute', arrival_time) AS window_start,
       date_trunc('minute', arrival_time) + INTERVAL 1 MINUTE AS window_end
FROM bus_messages WHERE topic = 'numbers-pb'
