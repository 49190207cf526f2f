"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m feedfold country_summary /data/landed /data/out/country_summary
    python -m feedfold --list
"""

from __future__ import annotations

import argparse
import sys

from feedfold.plans import (analytics, changes, documents, epidemics, jobs, landed_files, panels,
                            pipeline, reports, staging, trends)

JOBS = {
    "country_summary": jobs.run_country_summary,
    "country_summary_compat": jobs.run_country_summary_compat,
    "country_summary_outer": jobs.run_country_summary_outer,
    "vaccination_summary": jobs.run_vaccination_summary,
    "case_summary": jobs.run_case_summary,
    "indicator_summary": jobs.run_indicator_summary,
    "indicator_summary_compat": jobs.run_indicator_summary_compat,
    "distinct_countries": reports.distinct_countries,
    "common_keys": reports.common_keys,
    "keep_common_keys": reports.keep_common_keys,
    "null_profile": reports.null_profile,
    "schema_profile": reports.schema_profile,
    "table_audit": reports.table_audit,
    "duplicate_report": reports.duplicate_report,
    "dedupe_exact_rows": reports.dedupe_exact_rows,
    "width_violations": reports.width_violations,
    "int_range_violations": reports.int_range_violations,
    "key_variant_report": reports.key_variant_report,
    "country_match_report": reports.country_match_report,
    "unknown_country_keys": reports.unknown_country_keys,
    "date_format_report": reports.date_format_report,
    "late_rows_report": reports.late_rows_report,
    "country_freshness": reports.country_freshness,
    "latest_report_per_country_date": reports.latest_report_per_country_date,
    "approx_distinct_countries": reports.approx_distinct_countries,
    "approx_daily_quantiles": reports.approx_daily_quantiles,
    "fill_missing_vaccinations": staging.fill_missing_vaccinations,
    "fill_missing_cases": staging.fill_missing_cases,
    "fill_missing_indicators": staging.fill_missing_indicators,
    "conform_vaccinations": staging.conform_vaccinations,
    "conform_indicators": staging.conform_indicators,
    "enforce_text_widths": staging.enforce_text_widths,
    "drop_incomplete_rows": staging.drop_incomplete_rows,
    "validate_feed_schemas": staging.validate_feed_schemas,
    "parse_case_lines": landed_files.parse_case_lines,
    "quarantine_bad_lines": landed_files.quarantine_bad_lines,
    "line_reconciliation": landed_files.line_reconciliation,
    "case_summary_from_lines": landed_files.case_summary_from_lines,
    "encode_case_documents": documents.encode_case_documents,
    "decode_case_documents": documents.decode_case_documents,
    "decode_vaccination_documents": documents.decode_vaccination_documents,
    "document_key_profile": documents.document_key_profile,
    "document_round_trip": documents.document_round_trip,
    "stage_documents": documents.stage_documents,
    "stage_feeds": pipeline.stage_feeds,
    "replace_staging_table": pipeline.replace_staging_table,
    "append_rows_twice": pipeline.append_rows_twice,
    "incremental_stage_cases": pipeline.incremental_stage_cases,
    "upsert_daily_cases": pipeline.upsert_daily_cases,
    "publish_summary": pipeline.publish_summary,
    "refresh_summary": pipeline.refresh_summary,
    "land_datasets": pipeline.land_datasets,
    "indicator_correlations": analytics.indicator_correlations,
    "deaths_regression": analytics.deaths_regression,
    "country_clusters": analytics.country_clusters,
    "key_variant_components": analytics.key_variant_components,
    "dedupe_column_values": analytics.dedupe_column_values,
    "summary_changes": changes.summary_changes,
    "interpolate_case_totals": panels.interpolate_case_totals,
    "continent_month_rollup": panels.continent_month_rollup,
    "daily_country_panel": panels.daily_country_panel,
    "combine_case_sources": panels.combine_case_sources,
    "epidemic_waves": epidemics.epidemic_waves,
    "cases_as_known": epidemics.cases_as_known,
    "country_profile_history": epidemics.country_profile_history,
    "vaccine_rollout": epidemics.vaccine_rollout,
    "lagged_correlations": epidemics.lagged_correlations,
    "case_forecast": epidemics.case_forecast,
    "weekly_case_trend": trends.weekly_case_trend,
    "vaccination_coverage": trends.vaccination_coverage,
    "published_rejects": pipeline.published_rejects,
    "stale_countries": reports.stale_countries,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to (replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source or not args.output:
        parser.error("give a known job, a source folder and an output folder")
    from feedfold.session import build_session
    spark = build_session(master=args.master)
    JOBS[args.job](spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
