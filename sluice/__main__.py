"""Run one sluice job from the command line.

    python -m sluice JOB RAW_FOLDER [--show N | --out PATH] [--master local[8]]

RAW_FOLDER holds the raw tables as ``<table>.parquet``.  ``--out`` writes the
job's result as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from sluice.plans import access, dictionary, landing, pairs, service, status, text, ticks

JOBS = {
    "access_log_clean": access.access_log_clean,
    "access_log_rejects": access.access_log_rejects,
    "access_log_to_warehouse": access.access_log_to_warehouse,
    "hourly_site_traffic": access.hourly_site_traffic,
    "hourly_distinct_users_approx": access.hourly_distinct_users_approx,
    "access_user_sessions": access.access_user_sessions,
    "arity_filter": access.arity_filter,
    "route_by_source": access.route_by_source,
    "ip_to_long": access.ip_to_long_query,
    "request_line": access.request_line,
    "request_params": access.request_params_query,
    "log_time": access.log_time,
    "json_object_filter": landing.json_object_filter,
    "json_decode": landing.json_decode,
    "json_encode": landing.json_encode,
    "access_json_landing": landing.access_json_landing,
    "warehouse_sink": landing.warehouse_sink,
    "hour_range_scan": landing.hour_range_scan,
    "topic_sink": landing.topic_sink,
    "topic_sink_partitioned": landing.topic_sink_partitioned,
    "topic_scan": landing.topic_scan,
    "service_log_items": service.service_log_items,
    "service_items_warehouse": service.service_items_warehouse,
    "route_by_prefix": service.route_by_prefix,
    "element_type": service.element_type_query,
    "payload_explode": service.payload_explode,
    "snake_case": service.snake_case_names,
    "conform_types": service.conform_types,
    "status_page_sum": status.status_page_sum,
    "status_topic_copy": status.status_topic_copy,
    "dict_change_feed": dictionary.dict_change_feed,
    "dict_snapshot": dictionary.dict_snapshot,
    "dict_feed_resume": dictionary.dict_feed_resume,
    "delimited_project": dictionary.delimited_project,
    "first_word": dictionary.first_word_query,
    "lookup_asof": dictionary.lookup_asof,
    "lookup_default": dictionary.lookup_default,
    "lookup_struct_key": dictionary.lookup_struct_key,
    "lookup_broadcast": dictionary.lookup_broadcast,
    "lookup_broadcast_keyed": dictionary.lookup_broadcast_keyed,
    "lookup_ttl": dictionary.lookup_ttl,
    "lookup_copartitioned": dictionary.lookup_copartitioned,
    "lookup_salted": dictionary.lookup_salted,
    "country_lookup_count": dictionary.country_lookup_count,
    "country_marker_side_output": dictionary.country_marker_side_output,
    "running_total_first_label": dictionary.running_total_first_label,
    "union_all": dictionary.union_all,
    "union_lookup": dictionary.union_lookup,
    "tokenize": text.tokenize,
    "word_count": text.word_count,
    "word_count_running": text.word_count_running,
    "line_running_count_parquet": text.line_running_count_parquet,
    "token_total": text.token_total,
    "token_running_total": text.token_running_total,
    "tumbling_all": text.tumbling_all,
    "text_sink_hourly": text.text_sink_hourly,
    "text_sink_rolling": text.text_sink_rolling,
    "tumbling_offset": ticks.tumbling_offset,
    "tumbling_aggregate": ticks.tumbling_aggregate,
    "sliding_reduce": ticks.sliding_reduce,
    "session_fixed": ticks.session_fixed,
    "session_dynamic": ticks.session_dynamic,
    "count_window_all": ticks.count_window_all,
    "count_trigger": ticks.count_trigger,
    "count_trigger_evict": ticks.count_trigger_evict,
    "watermark_supplied": ticks.watermark_supplied,
    "watermark_periodic": ticks.watermark_periodic,
    "watermark_punctuated": ticks.watermark_punctuated,
    "watermark_ascending": ticks.watermark_ascending,
    "watermark_bounded": ticks.watermark_bounded,
    "late_drop": ticks.late_drop,
    "late_data_report": ticks.late_data_report,
    "time_bucket": ticks.time_bucket,
    "parquet_sink_hourly": ticks.parquet_sink_hourly,
    "parquet_sink_compressed": ticks.parquet_sink_compressed,
    "session_join": pairs.session_join,
    "session_cogroup": pairs.session_cogroup,
    "inactivity_flush": pairs.inactivity_flush,
    "inactivity_flush_event_time": pairs.inactivity_flush_event_time,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.master:
        from sluice.session import local_session

        spark = local_session(cores=int(args.master.strip("local[]*") or 8))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
