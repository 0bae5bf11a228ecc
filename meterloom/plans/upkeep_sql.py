"""DuckDB SQL equivalents of the plans in `upkeep`."""

from meterloom.plans.common_sql import INCOMING_OUTCOMES, upsert_sql, deduplicate_sql

_VALID_AFTER_REPLAY = "(FROM judged WHERE second_reason IS NULL)"

REPLAY_REJECTED_READINGS = f"""
    WITH judged AS MATERIALIZED (
        SELECT DISTINCT i.*, CASE
            WHEN outcome = 'accepted' THEN NULL
            WHEN outcome NOT IN ('below_minimum', 'above_maximum')
                OR measure_type_name IS DISTINCT FROM '温度' THEN outcome
            WHEN value < -10 THEN 'below_minimum'
            WHEN value > 50 THEN 'above_maximum' END AS second_reason
        FROM {INCOMING_OUTCOMES} i
        LEFT JOIN tags t ON t.tag_id = i.tag_id LEFT JOIN measure_types USING (measure_type_id))
    SELECT j.path, j.modified, j.row_no, j.col_no, j.timestamp, j.tag_id, j.outcome AS first_reason,
        coalesce(j.second_reason, if(w.path IS NULL, 'superseded', 'loaded')) AS outcome,
        s.value AS stored_value
    FROM judged j
    LEFT JOIN {deduplicate_sql(_VALID_AFTER_REPLAY)} w USING (path, modified, row_no, col_no)
    LEFT JOIN {upsert_sql(_VALID_AFTER_REPLAY)} s ON s.timestamp = j.timestamp AND s.tag_id = j.tag_id
    WHERE j.outcome != 'accepted'"""
