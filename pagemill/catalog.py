"""Every query by name. A query is a function of a session and a data folder."""

from pagemill.jobs import (
    archives,
    current_results,
    fetch_followup,
    full_harvest,
    keyword_harvest,
    keyword_reach,
    page_loading,
    record_files,
    record_folder,
    rerun_digest,
    shared_harvest,
    store_exports,
    store_mending,
    store_updates,
)
from pagemill.learning import (
    approval,
    communities,
    positions,
    recommendation,
    topics,
    word_votes,
)
from pagemill.plans import (
    cards,
    coverage,
    crawl_health,
    keywords,
    lineage,
    network,
    procedure,
    search_audit,
    searches,
    signers,
    site_drift,
    store_audit,
)
from pagemill.streaming import harvest, monitoring

_ALL_QUERIES = (
    archives.yearly_archive,
    archives.archive_update,
    fetch_followup.failure_log,
    fetch_followup.refetch_plan,
    full_harvest.full_harvest,
    keyword_harvest.keyword_harvest,
    keyword_harvest.keyword_harvest_with_store,
    keyword_harvest.document_store_reharvest,
    shared_harvest.shared_store_harvest,
    current_results.current_results_publish,
    rerun_digest.rerun_digest,
    store_mending.store_consolidation,
    store_mending.store_repair,
    keyword_reach.approx_keyword_reach,
    page_loading.page_ingest,
    page_loading.card_rejects,
    record_files.record_files_import,
    record_files.record_files_export,
    record_files.record_files_adoption,
    record_files.record_files_from_cards,
    record_folder.record_folder_publish,
    store_exports.store_documents,
    store_exports.store_wide_export,
    store_exports.child_cells_long,
    store_updates.keyword_retag,
    store_updates.keyword_upsert,
    store_updates.store_refresh,
    store_updates.new_steps_merge,
    approval.approval_prediction,
    communities.signer_communities,
    positions.signer_positions,
    recommendation.cosigner_recommendation,
    topics.title_topics,
    word_votes.committee_prediction,
    word_votes.keyword_suggestion,
    cards.page_cards,
    cards.tagged_records,
    cards.parsed_records,
    cards.card_metadata,
    cards.card_signers,
    cards.card_referrals,
    cards.card_steps,
    cards.html_table_cells,
    cards.bill_state_history,
    coverage.key_number_gaps,
    coverage.keyword_overlap,
    coverage.run_yield,
    crawl_health.search_plan,
    crawl_health.search_report,
    crawl_health.failure_streaks,
    crawl_health.failure_by_pace,
    keywords.escaped_titles,
    keywords.keyword_trend,
    keywords.keyword_cover,
    keywords.approx_frequent_title_phrases,
    lineage.law_citations,
    lineage.bill_families,
    lineage.refiling_chains,
    network.cosigner_pairs,
    network.signer_influence,
    network.cosigner_groups,
    network.cosigner_cores,
    network.approx_signer_reach,
    procedure.committee_backlog,
    procedure.passage_funnel,
    procedure.step_transitions,
    procedure.time_to_report_survival,
    procedure.frequent_committee_sets,
    procedure.approx_report_delay_quantiles,
    searches.sheet_form_values,
    searches.bill_search,
    searches.bill_search_display,
    searches.search_facets,
    searches.ranked_title_search,
    searches.search_requests,
    search_audit.site_search_audit,
    signers.signer_activity,
    signers.top_signers_by_keyword,
    signers.bloc_cooperation,
    signers.signer_bloc_spells,
    signers.signer_name_clusters,
    site_drift.pagination_drift,
    site_drift.layout_drift,
    store_audit.store_reconcile,
    store_audit.store_integrity,
    store_audit.bill_counts_rollup,
    store_audit.audit_sample,
    harvest.full_harvest_stream,
    harvest.stream_keyword_upsert,
    harvest.stream_state_alerts,
    monitoring.stream_failure_log,
    monitoring.stream_failure_windows,
    monitoring.stream_search_progress,
    monitoring.stream_fetch_sessions,
    monitoring.stream_retry_match,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
