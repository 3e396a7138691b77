"""Registry of ingestion queries."""

from shopsignal.plans.ingest import deliveries, lateness, quality, repeats, topic

QUERIES = (
    topic.publish_behavior_lines,
    topic.ingest_behavior_topic,
    topic.topic_delivery_audit,
    lateness.late_drop_report_stream,
    deliveries.ingest_behavior_lines,
    deliveries.ingest_access_lines,
    deliveries.malformed_line_quarantine,
    quality.event_feed_quality,
    quality.feed_disorder_profile,
    repeats.dedupe_behavior_stream,
)
