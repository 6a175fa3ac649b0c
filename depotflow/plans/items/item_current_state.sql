-- However the stream is cut, it ends in the latest states of the whole log.
SELECT * FROM {{latest_item_states}}
