SELECT * FROM {{message_fields}} WHERE topic_name = 'place_topic' AND is_place
