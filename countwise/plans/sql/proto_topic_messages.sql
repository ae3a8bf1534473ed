-- The protobuf topic's messages, payloads untouched.
SELECT message_id, payload, publish_time FROM bus_messages WHERE topic = 'numbers-pb'
