"""DuckDB SQL for the round consistency checks."""

from replaylake.game_sql import PLAYED_ROUNDS

ROUND_INTEGRITY_AUDIT = f"""
WITH played AS (
    SELECT *, t_score::BIGINT + ct_score AS score, end_t_score::BIGINT + end_ct_score AS end_score
    FROM {PLAYED_ROUNDS}),
kills AS (FROM raw_kills WHERE round_num IS NOT NULL),
successive AS (
    SELECT r.*, p.end_score AS previous_score, p.end_tick AS previous_end
    FROM played r JOIN played p
    ON p.file_path = r.file_path AND p.round_num = r.round_num::BIGINT - 1)
SELECT file_path, round_num, 'restarted' AS issue FROM raw_rounds WHERE round_num IS NOT NULL
    GROUP BY file_path, round_num HAVING count(DISTINCT row_num) > 1
UNION SELECT file_path, round_num, 'missing_round'
    FROM kills ANTI JOIN played USING (file_path, round_num)
UNION SELECT file_path, round_num, 'score_step' FROM played WHERE end_score != score + 1
UNION SELECT file_path, round_num, 'score_gap' FROM successive WHERE score != previous_score
UNION SELECT file_path, round_num, 'overlap' FROM successive WHERE start_tick <= previous_end
UNION SELECT file_path, round_num, 'kill_outside'
    FROM kills JOIN played USING (file_path, round_num)
    WHERE tick < start_tick OR tick > end_official_tick
UNION SELECT file_path, round_num, 'died_twice' FROM kills WHERE victim_steam_id != '0'
    GROUP BY file_path, round_num, victim_steam_id HAVING count(DISTINCT row_num) > 1"""
