"""DuckDB reference queries for the jobs whose results can be expressed in SQL."""

from replaylake.plans.analytics import (
    players_sql,
    positions_sql,
    situations_sql,
    teams_sql,
    weapons_sql,
)
from replaylake.plans.audit import integrity_sql, keys_sql, landing_sql, schema_sql
from replaylake.plans.crawl import archives_sql, links_sql, monitoring_sql
from replaylake.plans.ingest import (
    daily_sql,
    derive_sql,
    load_sql,
    recordings_sql,
    records_sql,
    recovery_sql,
)
from replaylake.plans.models import networks_sql
from replaylake.plans.operations import alerts_sql, retirement_sql, schedule_sql
from replaylake.streaming import events_sql, watchers_sql

EXPECTED_SQL_BY_JOB = {
    "daily_match_ingest": daily_sql.DAILY_MATCH_INGEST,
    "catch_up_ingest": daily_sql.CATCH_UP_INGEST,
    "ingest_late_content": recovery_sql.INGEST_LATE_CONTENT,
    "trade_kills": derive_sql.TRADE_KILLS,
    "classify_buys": derive_sql.CLASSIFY_BUYS,
    "thin_player_frames": derive_sql.THIN_PLAYER_FRAMES,
    "load_recordings": load_sql.LOAD_RECORDINGS,
    "load_bomb_events": load_sql.LOAD_BOMB_EVENTS,
    "load_damages": load_sql.LOAD_DAMAGES,
    "load_flashes": load_sql.LOAD_FLASHES,
    "load_grenades": load_sql.LOAD_GRENADES,
    "load_kills": load_sql.LOAD_KILLS,
    "load_player_frames": load_sql.LOAD_PLAYER_FRAMES,
    "load_rounds": load_sql.LOAD_ROUNDS,
    "load_weapon_fires": load_sql.LOAD_WEAPON_FIRES,
    "load_player_frames_wide": load_sql.LOAD_PLAYER_FRAMES_WIDE,
    "build_team_frames": load_sql.BUILD_TEAM_FRAMES,
    "recordings_to_load": recordings_sql.RECORDINGS_TO_LOAD,
    "split_parser_records": records_sql.SPLIT_PARSER_RECORDS,
    "catch_up_load": recovery_sql.CATCH_UP_LOAD,
    "resume_interrupted_load": recovery_sql.RESUME_INTERRUPTED_LOAD,
    "land_archives": archives_sql.LAND_ARCHIVES,
    "list_day_matches": links_sql.LIST_DAY_MATCHES,
    "resolve_match_pages": links_sql.RESOLVE_MATCH_PAGES,
    "resolve_demo_links": links_sql.RESOLVE_DEMO_LINKS,
    "page_links": links_sql.PAGE_LINKS,
    "crawl_funnel": monitoring_sql.CRAWL_FUNNEL,
    "refetch_queue": monitoring_sql.REFETCH_QUEUE,
    "fetch_pacing_audit": monitoring_sql.FETCH_PACING_AUDIT,
    "failure_alerts": alerts_sql.FAILURE_ALERTS,
    "success_alerts": alerts_sql.SUCCESS_ALERTS,
    "retire_processed_files": retirement_sql.RETIRE_PROCESSED_FILES,
    "catch_up_plan": schedule_sql.CATCH_UP_PLAN,
    "run_health_report": schedule_sql.RUN_HEALTH_REPORT,
    "task_concurrency_report": schedule_sql.TASK_CONCURRENCY_REPORT,
    "round_integrity_audit": integrity_sql.ROUND_INTEGRITY_AUDIT,
    "key_conflict_report": keys_sql.KEY_CONFLICT_REPORT,
    "key_loss_audit": keys_sql.KEY_LOSS_AUDIT,
    "landing_audit": landing_sql.LANDING_AUDIT,
    "delivery_audit": landing_sql.DELIVERY_AUDIT,
    "relanded_recordings": landing_sql.RELANDED_RECORDINGS,
    "constraint_violations": schema_sql.CONSTRAINT_VIOLATIONS,
    "schema_drift_report": schema_sql.SCHEMA_DRIFT_REPORT,
    "stream_insert_ignore": events_sql.STREAMED_SHOTS,
    "stream_event_tables": events_sql.STREAMED_TABLES,
    "stream_player_totals": events_sql.PLAYER_TOTALS,
    "stream_parser_records": events_sql.ROUTED_LINES,
    "stream_trade_kills": events_sql.TRADE_PAIRS,
    "stream_fetch_errors": watchers_sql.FETCH_ERRORS,
    "stream_run_status": watchers_sql.TASK_STATUS,
    "stream_new_recordings": watchers_sql.READY_RECORDINGS,
    "player_scoreboard": players_sql.PLAYER_SCOREBOARD,
    "player_kast": players_sql.PLAYER_KAST,
    "opening_duels": players_sql.OPENING_DUELS,
    "roster_history": players_sql.ROSTER_HISTORY,
    "player_movement": positions_sql.PLAYER_MOVEMENT,
    "place_visits": positions_sql.PLACE_VISITS,
    "team_spacing": positions_sql.TEAM_SPACING,
    "spotting_pairs": positions_sql.SPOTTING_PAIRS,
    "kill_context": positions_sql.KILL_CONTEXT,
    "kill_heatmap": positions_sql.KILL_HEATMAP,
    "event_timeline": situations_sql.EVENT_TIMELINE,
    "clutch_rounds": situations_sql.CLUTCH_ROUNDS,
    "man_advantage": situations_sql.MAN_ADVANTAGE,
    "kill_impact": situations_sql.KILL_IMPACT,
    "bomb_plant_outcomes": situations_sql.BOMB_PLANT_OUTCOMES,
    "match_results": teams_sql.MATCH_RESULTS,
    "top_ranked_matches": teams_sql.TOP_RANKED_MATCHES,
    "buy_matchups": teams_sql.BUY_MATCHUPS,
    "map_side_balance": teams_sql.MAP_SIDE_BALANCE,
    "team_form": teams_sql.TEAM_FORM,
    "weapon_accuracy": weapons_sql.WEAPON_ACCURACY,
    "flash_conversions": weapons_sql.FLASH_CONVERSIONS,
    "grenade_damage": weapons_sql.GRENADE_DAMAGE,
    "firing_bursts": weapons_sql.FIRING_BURSTS,
    "roster_groups": networks_sql.ROSTER_GROUPS,
}
