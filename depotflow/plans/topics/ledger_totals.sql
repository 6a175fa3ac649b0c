-- stream_batch_ledger without its numbers of batches.
SELECT partition_no, count(*) AS n_messages, count(*) - count(payload) AS n_null,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM place_topic
GROUP BY partition_no
