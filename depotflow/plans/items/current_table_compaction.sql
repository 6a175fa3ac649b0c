-- Compaction leaves exactly the rows that readers saw before it.
SELECT * FROM {{stored_current_states}}
