-- Each run of a real item with the state that followed it, if any, and the seconds until then.
SELECT shk_id, state_id AS from_state,
       lead(state_id) OVER (PARTITION BY shk_id ORDER BY run_no) AS to_state,
       date_diff('second', valid_from, valid_to) AS seconds
FROM {{item_state_history}}
WHERE shk_id >= 1
