-- stream_topic_as_text without its batch numbers.
SELECT partition_no, offset_no,
       if(status = 'empty', 'Received an empty message', 'Received message: ' || message) AS line
FROM {{topic_replay_as_text}}
