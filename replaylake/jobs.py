"""Registry of jobs exposed by the CLI. Each takes a SparkSession and the input data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from replaylake.plans.analytics import players, positions, situations, teams, weapons
from replaylake.plans.audit import integrity, keys, landing, schema
from replaylake.plans.crawl import archives, links, monitoring
from replaylake.plans.ingest import (
    daily,
    derive,
    downloads,
    load,
    recordings,
    records,
    recovery,
)
from replaylake.plans.models import (
    anomalies,
    estimates,
    networks,
    places,
    ratings,
    scouting,
    tactics,
    win_probability,
)
from replaylake.plans.operations import alerts, retirement, schedule
from replaylake.streaming import events, watchers

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "crawl": (
        links.list_day_matches,
        links.resolve_match_pages,
        links.resolve_demo_links,
        links.page_links,
        archives.land_archives,
        archives.unpack_archives,
        monitoring.crawl_funnel,
        monitoring.refetch_queue,
        monitoring.fetch_pacing_audit,
    ),
    "ingest": (
        daily.daily_match_ingest,
        daily.catch_up_ingest,
        downloads.decode_recordings,
        downloads.ingest_recording_archives,
        derive.trade_kills,
        derive.classify_buys,
        derive.thin_player_frames,
        load.load_recordings,
        load.load_bomb_events,
        load.load_damages,
        load.load_flashes,
        load.load_grenades,
        load.load_kills,
        load.load_player_frames,
        load.load_rounds,
        load.load_weapon_fires,
        load.load_player_frames_wide,
        load.build_team_frames,
        recordings.recordings_to_load,
        records.split_parser_records,
        records.conform_damage_records,
        recovery.catch_up_load,
        recovery.resume_interrupted_load,
        recovery.ingest_late_content,
    ),
    "operations": (
        alerts.failure_alerts,
        alerts.success_alerts,
        retirement.retire_processed_files,
        schedule.catch_up_plan,
        schedule.run_health_report,
        schedule.task_concurrency_report,
    ),
    "audit": (
        integrity.round_integrity_audit,
        keys.key_conflict_report,
        keys.key_loss_audit,
        landing.landing_audit,
        landing.delivery_audit,
        landing.relanded_recordings,
        schema.constraint_violations,
        schema.schema_drift_report,
    ),
    "streaming": (
        events.stream_insert_ignore,
        events.stream_event_tables,
        events.stream_player_totals,
        events.stream_parser_records,
        events.stream_trade_kills,
        watchers.stream_fetch_errors,
        watchers.stream_run_status,
        watchers.stream_new_recordings,
    ),
    "analytics": (
        players.player_scoreboard,
        players.player_kast,
        players.opening_duels,
        players.roster_history,
        positions.player_movement,
        positions.place_visits,
        positions.team_spacing,
        positions.spotting_pairs,
        positions.kill_context,
        positions.kill_heatmap,
        situations.event_timeline,
        situations.clutch_rounds,
        situations.man_advantage,
        situations.kill_impact,
        situations.bomb_plant_outcomes,
        teams.match_results,
        teams.top_ranked_matches,
        teams.buy_matchups,
        teams.map_side_balance,
        teams.team_form,
        weapons.weapon_accuracy,
        weapons.flash_conversions,
        weapons.grenade_damage,
        weapons.firing_bursts,
    ),
    "models": (
        anomalies.aim_anomalies,
        estimates.approx_active_players,
        estimates.approx_speed_quantiles,
        estimates.frequent_positions,
        estimates.stored_key_filter,
        networks.roster_groups,
        networks.rotation_times,
        places.fill_place_names,
        ratings.team_strength,
        ratings.team_elo,
        ratings.duel_rank,
        scouting.similar_players,
        scouting.player_style_clusters,
        tactics.grenade_spot_clusters,
        tactics.round_tactic_clusters,
        win_probability.round_win_model,
        win_probability.live_win_probability,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
