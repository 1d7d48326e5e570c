"""Run one job from the command line and write its result.

    python -m privara JOB TABLES_DIR OUTPUT [--format parquet] [--secret-env NAME]
    spark-submit --py-files privara.zip privara/__main__.py JOB TABLES_DIR OUTPUT

``TABLES_DIR`` holds one Parquet folder per input table; the job's result is
written to ``OUTPUT`` (overwritten). Keyed jobs read their secret from the
environment variable named by ``--secret-env`` (default ``PRIVARA_SECRET``),
never from the command line, where it would show in process listings.
"""

from __future__ import annotations

import argparse
import os
import sys

from privara.plans import anonymization, contacts, customers, events, history, keystore, landing, relational, releases, requests, tables
from privara.session import build_session

JOBS = {
    "synthetic_name": anonymization.synthetic_name,
    "synthetic_email": anonymization.synthetic_email,
    "synthetic_national_id": anonymization.synthetic_national_id,
    "synthetic_phone": anonymization.synthetic_phone,
    "anonymize_table": anonymization.anonymize_table,
    "anonymize_keep_originals": anonymization.anonymize_keep_originals,
    "fake_value_collisions": anonymization.fake_value_collisions,
    "compare_anonymized_customers": anonymization.compare_anonymized_customers,
    "reidentification_risk": anonymization.reidentification_risk,
    "export_anonymized_files": anonymization.export_anonymized_files,
    "pseudonymize": customers.pseudonymize,
    "pseudonymize_keyed": customers.pseudonymize_keyed,
    "distinct_subjects": customers.distinct_subjects,
    "preview_limit": customers.preview_limit,
    "subject_keys": customers.subject_keys,
    "issue_subject_keys": customers.issue_subject_keys,
    "sql_generate_key": customers.sql_generate_key,
    "encrypt_columns": customers.encrypt_customer_table,
    "protect_customers": customers.protect_customers,
    "quarantine_unkeyed_rows": customers.quarantine_unkeyed_rows,
    "protected_view": customers.protected_view,
    "reveal_customers": customers.reveal_customers,
    "sql_decrypt": customers.sql_decrypt,
    "rotate_subject_keys": customers.rotate_subject_keys,
    "join_subject_keys": customers.join_subject_keys,
    "validate_key_store": customers.validate_key_store,
    "scan_table": relational.scan_table,
    "project_columns": relational.project_columns,
    "derive_column": relational.derive_column,
    "drop_column": relational.drop_column,
    "write_table_replace": tables.write_table_replace,
    "rewrite_table_in_place": tables.rewrite_table_in_place,
    "read_directory": landing.read_directory,
    "landing_header_audit": landing.landing_header_audit,
    "ingest_file_stats": landing.ingest_file_stats,
    "landing_quarantine_report": landing.landing_quarantine_report,
    "infer_folder_schema": landing.infer_folder_schema,
    "ingest_landing_files": landing.ingest_landing_files,
    "purge_erased_from_landing_files": landing.purge_erased_from_landing_files,
    "assign_missing_ids": landing.assign_missing_ids,
    "protected_customer_history": history.protected_customer_history,
    "reveal_customer_history": history.reveal_customer_history,
    "anonymize_customer_files": landing.anonymize_customer_files,
    "upsert_protected_customers": landing.upsert_protected_customers,
    "dedupe_account_events": events.dedupe_account_events,
    "latest_record_per_subject": events.latest_record_per_subject,
    "pseudonymize_event_subjects": events.pseudonymize_event_subjects,
    "pseudonymous_activity_summary": events.pseudonymous_activity_summary,
    "segment_activity_on_protected": events.segment_activity_on_protected,
    "approx_distinct_subjects": events.approx_distinct_subjects,
    "approx_distinct_pseudonyms_per_file": events.approx_distinct_pseudonyms_per_file,
    "pseudonym_crosswalk": events.pseudonym_crosswalk,
    "shared_identifier_subjects": events.shared_identifier_subjects,
    "link_subject_identities": events.link_subject_identities,
    "mask_identifiers_in_notes": events.mask_identifiers_in_notes,
    "protect_account_events": events.protect_account_events,
    "reveal_account_events": events.reveal_account_events,
    "erase_subjects_by_key": requests.erase_subjects_by_key,
    "erasure_verification": requests.erasure_verification,
    "subject_access_export": requests.subject_access_export,
    "match_requests_to_subjects": requests.match_requests_to_subjects,
    "third_party_mentions_in_notes": events.third_party_mentions_in_notes,
    "rebuild_protected_from_files": landing.rebuild_protected_from_files,
    "rotate_keys_across_stores": keystore.rotate_keys_across_stores,
    "protect_stores_concurrently": keystore.protect_stores_concurrently,
    "wrap_key_store": keystore.wrap_key_store,
    "expire_inactive_subjects": keystore.expire_inactive_subjects,
    "marketing_contact_list": contacts.marketing_contact_list,
    "breach_notification_list": contacts.breach_notification_list,
    "protected_segment_report_by_pseudonym": releases.protected_segment_report_by_pseudonym,
    "release_k_anonymous_customers": releases.release_k_anonymous_customers,
    "export_protected_customers": releases.export_protected_customers,
    "anonymized_test_copy": releases.anonymized_test_copy,
    "personal_data_inventory": releases.personal_data_inventory,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="privara", description="Run one de-identification job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--secret-env", default="PRIVARA_SECRET")
    args = parser.parse_args(argv)
    if args.secret_env != "PRIVARA_SECRET" and args.secret_env in os.environ:
        os.environ["PRIVARA_SECRET"] = os.environ[args.secret_env]
    spark = build_session(app=f"privara-{args.job}")
    JOBS[args.job](spark, args.tables_dir).write.format(args.format).mode("overwrite").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
