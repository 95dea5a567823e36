"""Registry of the jobs exposed by the CLI."""

from filedocket.plans.batches import dispatch, messaging, planning
from filedocket.plans.estimates import sketches
from filedocket.plans.evidence import outcomes, pairs, ranks
from filedocket.plans.identity import aliases, lineage, near_misses
from filedocket.plans.ledgers import audits, recording
from filedocket.plans.listings import intake, inventories, notifications, snapshots
from filedocket.plans.models import capacity, habits, risks
from filedocket.plans.reports import submissions, throughput, unfinished
from filedocket.plans.selection import changed, history, pending, publishing, repairs
from filedocket.streaming import loading, selection, senders, store

JOBS = (
    pending.pending_files,
    pending.all_pending_files,
    pending.pending_merged_districts,
    pending.manifest_status,
    pending.latest_file_per_group,
    pending.exclude_loaded_keys,
    changed.changed_files,
    changed.changed_files_strict,
    changed.snapshot_diff,
    changed.monthly_changed_runs,
    changed.files_missed_by_diff,
    changed.pending_vs_changed,
    publishing.publish_manifest,
    publishing.publish_merged_districts,
    publishing.publish_changes_and_advance,
    publishing.publish_all_feeds,
    publishing.load_cycle_to_end,
    history.backfill_manifests,
    history.merge_winner_table,
    repairs.reload_manifest,
    repairs.pending_lost_to_spelling,
    messaging.work_batches,
    messaging.read_batch_messages,
    planning.assign_batches,
    planning.size_balanced_batches,
    planning.batch_counts,
    dispatch.dispatch_backlog,
    dispatch.resume_batch_dispatch,
    outcomes.file_dispositions,
    outcomes.horizon_sweep,
    pairs.marker_confirmed_files,
    pairs.marker_interval_join,
    pairs.winner_marker_pairs,
    pairs.change_marker_partners,
    ranks.rank_newest_first,
    ranks.rank_oldest_first,
    inventories.list_store_inventory,
    inventories.build_listing_from_store,
    inventories.list_store,
    intake.mirror_listing,
    intake.unified_listing,
    intake.ingest_listing_export,
    intake.validate_listings,
    snapshots.snapshot_listing,
    snapshots.advance_baseline,
    snapshots.snapshot_change_kinds,
    notifications.apply_store_events,
    notifications.missed_notifications,
    notifications.file_version_history,
    recording.record_loaded_keys,
    recording.union_ledgers,
    audits.ledger_audit,
    audits.overwritten_after_load,
    audits.premature_loads,
    audits.superseded_files,
    submissions.awaiting_marker,
    submissions.submission_sets,
    submissions.submission_gaps,
    unfinished.draft_uploads,
    unfinished.undersized_uploads,
    throughput.district_freshness,
    throughput.daily_backlog,
    throughput.upload_volume_rollup,
    throughput.feed_reconciliation,
    lineage.copy_lineage,
    aliases.district_alias_groups,
    near_misses.near_miss_keys,
    sketches.approx_distinct_counts,
    sketches.approx_marker_lag,
    sketches.approx_heavy_districts,
    sketches.approx_ledger_filter,
    risks.qa_failure_model,
    risks.marker_arrival_model,
    capacity.row_count_model,
    capacity.upload_forecast,
    habits.district_habit_clusters,
    selection.stream_pending_files,
    selection.stream_confirmed_files,
    selection.stream_snapshot_changes,
    selection.stream_changed_files,
    loading.stream_work_batches,
    loading.finish_work_batches,
    loading.stream_load_latency,
    senders.stream_marker_timeouts,
    senders.stream_upload_sessions,
    store.stream_listing_upsert,
    store.stream_upload_counts,
)
