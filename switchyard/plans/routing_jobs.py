"""Packaged routing jobs over the curated session, segment and queue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators import groups as g
from switchyard.operators import routing as r
from switchyard.plans.catalog import FIRST_DAY, LAST_DAY, load
from switchyard.plans.reported import staged, with_reports

_RANGE = (
    f"TIMESTAMPTZ '{FIRST_DAY.isoformat()} 00:00:00+00:00' "
    f"AND conversacion_fecha_inicio < TIMESTAMPTZ '{LAST_DAY.isoformat()} 00:00:00+00:00' + INTERVAL 1 DAY"
)

# Reference SQL of the routing queries, over views named after the tables.
FILTER_RECORDED_SESSIONS_SQL = f"""
SELECT * FROM call_sessions
WHERE interaccion_grabada AND conversacion_fecha_inicio >= {_RANGE}
"""

JOIN_SEGMENTS_QUEUES_SQL = """
SELECT s.conversacion_id, s.cola_atencion_id, s.conversaciones_fecha_inicio,
       q.cola_nombre, q.caso_uso_nombre, q.bucket_nombre, q.prefix_nombre, q.organizacion_id
FROM call_segments s JOIN queues q
  ON lower(s.cola_atencion_id) = lower(q.cola_id) AND q.grabacion_estado = '1'
"""

FIRST_ELIGIBLE_QUEUE_SQL = f"""
SELECT conversacion_id, conversaciones_fecha_inicio, cola_nombre, caso_uso_nombre, bucket_nombre, prefix_nombre,
       organizacion_id
FROM (
  SELECT lower(conversacion_id) AS conversacion_id, conversaciones_fecha_inicio, cola_nombre, caso_uso_nombre,
         bucket_nombre, prefix_nombre, organizacion_id,
         row_number() OVER (PARTITION BY lower(conversacion_id)
                            ORDER BY conversaciones_fecha_inicio ASC NULLS LAST,
                                     caso_uso_nombre ASC NULLS LAST, cola_nombre ASC NULLS LAST) AS rn
  FROM ({JOIN_SEGMENTS_QUEUES_SQL}))
WHERE rn = 1
"""

JOIN_SESSIONS_FIRST_QUEUE_SQL = f"""
SELECT lower(s.conversacion_id) AS conversacion_id, s.cliente_prefijo, s.operacion_prefijo, f.cola_nombre,
       f.caso_uso_nombre, f.bucket_nombre, f.prefix_nombre, f.organizacion_id
FROM ({FILTER_RECORDED_SESSIONS_SQL}) s JOIN ({FIRST_ELIGIBLE_QUEUE_SQL}) f ON lower(s.conversacion_id) = f.conversacion_id
"""

ROUTED_ROWS_SQL = f"""
WITH joined AS ({JOIN_SEGMENTS_QUEUES_SQL}),
ranked AS (
  SELECT lower(conversacion_id) AS conversacion_id, cola_nombre, caso_uso_nombre, bucket_nombre,
         prefix_nombre, organizacion_id,
         row_number() OVER (PARTITION BY lower(conversacion_id)
                            ORDER BY conversaciones_fecha_inicio ASC NULLS LAST,
                                     caso_uso_nombre ASC NULLS LAST, cola_nombre ASC NULLS LAST) AS rn
  FROM joined),
recorded AS ({FILTER_RECORDED_SESSIONS_SQL})
SELECT DISTINCT lower(s.conversacion_id) AS conversacion_id, s.cliente_prefijo, f.cola_nombre,
       f.caso_uso_nombre, f.bucket_nombre, f.prefix_nombre,
       CASE WHEN regexp_matches(f.organizacion_id, '(?i)^org_[0-9]+$')
            THEN 'org-' || CAST(CAST(regexp_extract(f.organizacion_id, '[0-9]+$') AS HUGEINT) AS VARCHAR)
            WHEN regexp_matches(f.organizacion_id, '^org-[0-9]+$') THEN f.organizacion_id END AS organizacion_id
FROM recorded s JOIN ranked f ON lower(s.conversacion_id) = f.conversacion_id AND f.rn = 1
"""

ROUTING_COVERAGE_SQL = f"""
WITH recorded AS (
  SELECT DISTINCT cliente_prefijo, CAST(conversacion_fecha_inicio AT TIME ZONE 'UTC' AS DATE) AS date,
         lower(conversacion_id) AS conv
  FROM ({FILTER_RECORDED_SESSIONS_SQL})),
routed AS (SELECT DISTINCT lower(conversacion_id) AS conv FROM ({JOIN_SEGMENTS_QUEUES_SQL}))
SELECT r.cliente_prefijo, r.date, count(*) AS recorded, count(x.conv) AS routed, count(*) - count(x.conv) AS unrouted
FROM recorded r LEFT JOIN routed x ON r.conv = x.conv
GROUP BY r.cliente_prefijo, r.date
"""


def _tables(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "call_sessions"), load(spark, data_dir, "call_segments"), load(spark, data_dir, "queues")


def filter_recorded_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded sessions started in the packaged date span."""
    return r.filter_recorded_sessions(load(spark, data_dir, "call_sessions"), FIRST_DAY, LAST_DAY)


def join_segments_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment joined to its recording queue."""
    return r.join_segments_queues(load(spark, data_dir, "call_segments"), load(spark, data_dir, "queues"))


def first_eligible_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's first recording queue."""
    return r.first_eligible_queue(join_segments_queues(spark, data_dir))


def join_sessions_first_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded sessions of the span joined to their first queue."""
    return r.join_sessions_first_queue(filter_recorded_sessions(spark, data_dir), first_eligible_queue(spark, data_dir))


def distinct_routed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routing rows of the span, tenant normalised."""
    return r.distinct_routed_rows(join_sessions_first_queue(spark, data_dir))


def route_recorded_conversations(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Route every recorded conversation of the span (all tenants).

    Reports ``use_cases`` (the routed ids, sorted by tenant and use case) and ``destinations`` (use cases that name two).
    """
    sessions, segments, queues = _tables(spark, data_dir)
    routed = staged(r.route_recorded_conversations(sessions, segments, queues, FIRST_DAY, LAST_DAY), "routed")
    grouped = g.routed_use_case_rows(routed)
    ids = grouped.select("organization_id", "caso_uso_nombre", "bucket_nombre", "prefix_nombre", "conversacion_id").distinct()
    return with_reports(routed, reports, use_cases=ids.sort("organization_id", "caso_uso_nombre"),
                        destinations=g.check_group_destinations(grouped))


def routing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded conversations per client and day, routed or not."""
    sessions, segments, queues = _tables(spark, data_dir)
    return r.routing_coverage(sessions, segments, queues, FIRST_DAY, LAST_DAY)
