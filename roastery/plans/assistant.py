"""Assistant jobs: traces, reviews, text rules, retrieval and usage-log questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import documents as docs
from roastery.operators import judge as J
from roastery.operators import retrieval
from roastery.operators import text as T
from roastery.operators import traces as TR
from roastery.operators import usage as U
from roastery.session import ensure_checkpoint_dir, new_run_dir
from roastery.sources.tables import Tables

AS_OF = "2026-12-31"


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.root_spans(Tables(spark, data_dir).trace_spans).select("span_id", "trace_id", F.col("input").alias("question"))


ROOT_SPANS_SQL = """
WITH r AS (SELECT DISTINCT span_id, trace_id, parent_id, tool, start_ts, end_ts, input, output, state
           FROM trace_spans WHERE parent_id IS NULL)
"""


def trace_summary(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """One row per trace: question, final answer, duration, state and span counts."""
    return TR.trace_summary(Tables(spark, data_dir).trace_spans, state)


TRACE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM trace_spans),
root AS (SELECT trace_id, arg_min_null(input, (start_ts, span_id)) AS request, arg_min_null(output, (start_ts, span_id)) AS response,
                arg_min_null(state, (start_ts, span_id)) AS state,
                arg_min_null(CAST(trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 1000) AS BIGINT), (start_ts, span_id)) AS duration_ms
         FROM s WHERE parent_id IS NULL GROUP BY 1),
c AS (SELECT trace_id, COUNT(*) AS span_count, COUNT(*) FILTER (WHERE state = 'ERROR') AS error_span_count FROM s GROUP BY 1)
SELECT c.trace_id, request, response, state, duration_ms, span_count, error_span_count FROM c LEFT JOIN root USING (trace_id)
"""


def span_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool calls within each trace: order, start offset and duration."""
    return TR.span_timeline(Tables(spark, data_dir).trace_spans)


SPAN_TIMELINE_SQL = """
WITH s AS (SELECT DISTINCT * FROM trace_spans),
t0 AS (SELECT trace_id, min(start_ts) AS t0 FROM s GROUP BY 1)
SELECT s.trace_id, span_id, tool, CAST(row_number() OVER (PARTITION BY s.trace_id ORDER BY start_ts, span_id) AS INTEGER) AS seq,
       CAST(trunc((epoch_us(start_ts) - epoch_us(t0)) / 1000) AS BIGINT) AS start_offset_ms,
       CAST(trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 1000) AS BIGINT) AS duration_ms, state
FROM s JOIN t0 USING (trace_id) WHERE parent_id IS NOT NULL
"""


def span_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and root of every span, following parent links to any length."""
    return TR.span_depth(spark, Tables(spark, data_dir).trace_spans)


SPAN_DEPTH_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT span_id, trace_id, parent_id FROM trace_spans),
walk(span_id, cur, depth) AS (
  SELECT span_id, span_id, 0 FROM s
  UNION ALL
  SELECT w.span_id, p.parent_id, w.depth + 1 FROM walk w JOIN s p ON p.span_id = w.cur
  WHERE p.parent_id IS NOT NULL AND w.depth < 10000),
ends AS (SELECT w.span_id, arg_max_null(w.cur, w.depth) AS top, max(w.depth) AS depth FROM walk w GROUP BY 1)
SELECT s.span_id, s.trace_id,
       CASE WHEN t.parent_id IS NULL AND t.span_id IS NOT NULL AND e.depth < 10000 THEN CAST(e.depth AS INTEGER) END AS depth,
       CASE WHEN t.parent_id IS NULL AND t.span_id IS NOT NULL AND e.depth < 10000 THEN e.top END AS root_span_id
FROM s JOIN ends e USING (span_id) LEFT JOIN s t ON t.span_id = e.top
"""


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label schemas each started reviewer has not yet answered on a trace."""
    t = Tables(spark, data_dir)
    return TR.review_worklist(t.trace_ratings, t.trace_spans)


REVIEW_WORKLIST_SQL = """
WITH started AS (SELECT DISTINCT trace_id, reviewer FROM trace_ratings WHERE trace_id IN (SELECT trace_id FROM trace_spans)),
todo AS (SELECT trace_id, reviewer, s AS schema_name FROM started, (VALUES ('answer_quality'), ('grounded_in_data')) v(s)),
done AS (SELECT DISTINCT trace_id, reviewer, lower(regexp_replace(name, '\\s+', '', 'g')) AS schema_name FROM trace_ratings)
SELECT * FROM todo EXCEPT SELECT * FROM done
"""


def attach_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ratings attached to traces as an evaluation set."""
    t = Tables(spark, data_dir)
    return TR.attach_assessments(t.trace_ratings, t.trace_spans)


ATTACH_ASSESSMENTS_SQL = """
WITH opts(schema, opt, idx) AS (VALUES ('answer_quality', 'poor', 1), ('answer_quality', 'fair', 2),
       ('answer_quality', 'good', 3), ('answer_quality', 'excellent', 4), ('grounded_in_data', 'yes', 1), ('grounded_in_data', 'no', 2)),
v AS (SELECT r.*, o.schema, o.idx FROM trace_ratings r JOIN opts o ON o.schema = lower(trim(r.name)) AND o.opt = lower(trim(r.value))),
l AS (SELECT trace_id, reviewer, schema, arg_max_null(idx, (rated_ts, rating_id)) AS idx FROM v GROUP BY 1, 2, 3),
per AS (SELECT trace_id, COUNT(*) FILTER (WHERE schema = 'answer_quality') AS quality_votes,
               AVG(idx) FILTER (WHERE schema = 'answer_quality') AS quality_mean,
               COUNT(*) FILTER (WHERE schema = 'grounded_in_data' AND idx = 1) AS grounded_yes,
               COUNT(*) FILTER (WHERE schema = 'grounded_in_data' AND idx = 2) AS grounded_no FROM l GROUP BY 1),
s AS (SELECT DISTINCT * FROM trace_spans),
root AS (SELECT trace_id, arg_min_null(input, (start_ts, span_id)) AS request, arg_min_null(output, (start_ts, span_id)) AS response
         FROM s WHERE parent_id IS NULL GROUP BY 1),
tr AS (SELECT DISTINCT trace_id FROM s)
SELECT per.trace_id, request, response, quality_votes, quality_mean, grounded_yes, grounded_no
FROM per JOIN tr USING (trace_id) LEFT JOIN root USING (trace_id)
"""


def rating_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a grounding judge from reviewer votes and score every finished trace; the
    model and its held-out AUC are stored in this run's folder."""
    t = Tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    # Training, evaluation and scoring each pass over the features: compute them once.
    feats = J.trace_features(t.trace_spans, t.fault_events, t.order_requests).checkpoint()
    labels = TR.grounding_labels(t.trace_ratings)
    judge = J.train(feats, labels)
    run = new_run_dir(spark, "rating_judge")
    judge.model.write().overwrite().save(f"{run}/model")
    spark.range(1).select(
        F.lit(judge.held_out_auc).cast("double").alias("held_out_auc"),
        F.lit(judge.held_out_count).cast("bigint").alias("held_out_traces"),
    ).write.mode("overwrite").json(f"{run}/evaluation")
    return J.score(judge, feats)


def pii_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant questions with emails, SSNs, cards, phones and IPv4 addresses masked."""
    q = _questions(spark, data_dir)
    masked, count = T.mask_pii("question")
    return q.select("span_id", "trace_id", masked.alias("masked_input"), count.alias("pii_count"))


def policy_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALLOW, DENY or ASK per question by ordered rules, with the rule that fired."""
    q = _questions(spark, data_dir)
    decision, rule = T.policy_decision("question")
    return q.select("span_id", "trace_id", decision.alias("decision"), rule.alias("rule"))


def route_questions(spark: SparkSession, data_dir: str, min_score: int = 2) -> DataFrame:
    """Route each question to the best-described source, else the web-search fallback."""
    t = Tables(spark, data_dir)
    return T.route(_questions(spark, data_dir), t.agent_sources, min_score)


def retrieve_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most relevant fault reports per question by TF-IDF over report text."""
    f = Tables(spark, data_dir).fault_report_files
    raw = docs.raw_reports(docs.first_versions(f.where(docs.name_matches("path")))).where(F.col("raw_text").isNotNull())
    return retrieval.retrieve(_questions(spark, data_dir), retrieval.build_index(raw, k))


def grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault codes and part numbers cited in answers that the data does not contain."""
    t = Tables(spark, data_dir)
    answers = TR.root_spans(t.trace_spans).where(F.col("output").isNotNull()).select(
        "span_id", "trace_id", F.col("output").alias("answer")
    )
    codes = t.fault_events.select(F.upper(F.trim("fault_code")).alias("code"))
    parts = t.order_requests.select(F.col("part_id").alias("part"))
    return T.ungrounded(answers, codes, parts)


def usage_hourly(spark: SparkSession, data_dir: str, endpoint: str = "chat-large-v2") -> DataFrame:
    """Requests and tokens per hour and requester for one endpoint, newest hour first."""
    return U.hourly(Tables(spark, data_dir).endpoint_usage, endpoint)


USAGE_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM endpoint_usage WHERE endpoint_name = 'chat-large-v2')
SELECT date_trunc('hour', timezone('UTC', request_time)) AS hour, requester, COUNT(*) AS requests,
       CAST(SUM(input_token_count) AS BIGINT) AS input_tokens, CAST(SUM(output_token_count) AS BIGINT) AS output_tokens
FROM r GROUP BY 1, 2 ORDER BY hour DESC, requester
"""


def usage_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Last seven days of usage per user: calls, tokens, mean latency and cost."""
    return U.summary(Tables(spark, data_dir).endpoint_usage, U.price_table(spark), as_of, days)


USAGE_SUMMARY_SQL = """
WITH p(endpoint_name, i, o) AS (VALUES ('chat-large-v2', 3.00, 15.00), ('chat-small-v1', 0.25, 1.25),
       ('embed-text-v3', 0.10, 0.0), ('code-assist-v1', 1.00, 5.00), ('rerank-v1', 0.50, 0.0)),
r AS (SELECT DISTINCT * FROM endpoint_usage
      WHERE CAST(timezone('UTC', request_time) AS DATE) BETWEEN DATE '2026-12-25' AND DATE '2026-12-31')
SELECT lower(requester) AS requester, COUNT(*) AS calls, CAST(COALESCE(SUM(input_token_count), 0) AS BIGINT) AS input_tokens,
       CAST(COALESCE(SUM(output_token_count), 0) AS BIGINT) AS output_tokens, AVG(latency_ms) AS avg_latency_ms,
       SUM((COALESCE(input_token_count, 0) * COALESCE(p.i, 0) + COALESCE(output_token_count, 0) * COALESCE(p.o, 0)) / 1e6) AS cost_usd
FROM r LEFT JOIN p USING (endpoint_name) GROUP BY 1
"""


def usage_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bill for model serving by user, by model and by tag, with shares of the month's cost."""
    return U.monthly_bill(Tables(spark, data_dir).endpoint_usage, U.price_table(spark))


USAGE_CHARGEBACK_SQL = """
WITH p(endpoint_name, i, o) AS (VALUES ('chat-large-v2', 3.00, 15.00), ('chat-small-v1', 0.25, 1.25),
       ('embed-text-v3', 0.10, 0.0), ('code-assist-v1', 1.00, 5.00), ('rerank-v1', 0.50, 0.0)),
r AS (SELECT DISTINCT * FROM endpoint_usage),
c AS (SELECT CAST(date_trunc('month', timezone('UTC', request_time)) AS DATE) AS month, lower(requester) AS requester, endpoint_name, tag,
             input_token_count AS i_tokens, output_token_count AS o_tokens, latency_ms,
             (COALESCE(input_token_count, 0) * COALESCE(p.i, 0) + COALESCE(output_token_count, 0) * COALESCE(p.o, 0)) / 1e6 AS cost
      FROM r LEFT JOIN p USING (endpoint_name)),
l AS (SELECT *, 'user' AS dimension, requester AS member FROM c UNION ALL SELECT *, 'model', endpoint_name FROM c
      UNION ALL SELECT *, 'tag', tag FROM c UNION ALL SELECT *, 'total', NULL FROM c),
g AS (SELECT month, dimension, member, COUNT(*) AS calls, CAST(COALESCE(SUM(i_tokens), 0) AS BIGINT) AS input_tokens,
             CAST(COALESCE(SUM(o_tokens), 0) AS BIGINT) AS output_tokens, AVG(latency_ms) AS avg_latency_ms, SUM(cost) AS cost_usd
      FROM l GROUP BY 1, 2, 3)
SELECT g.*, g.cost_usd / NULLIF(t.cost_usd, 0) AS cost_share
FROM g JOIN g t ON t.dimension = 'total' AND t.month IS NOT DISTINCT FROM g.month
"""


def usage_limit_audit(spark: SparkSession, data_dir: str, max_calls: int = 10, max_tokens: int = 20000) -> DataFrame:
    """Requests that went over a per-user hourly call limit or token budget."""
    return U.limit_audit(Tables(spark, data_dir).endpoint_usage, max_calls, max_tokens)


USAGE_LIMIT_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM endpoint_usage),
w AS (SELECT request_id, lower(requester) AS requester_user, date_trunc('hour', timezone('UTC', request_time)) AS period_start,
             row_number() OVER (PARTITION BY lower(requester), date_trunc('hour', timezone('UTC', request_time)) ORDER BY request_time, request_id) AS running_calls,
             SUM(COALESCE(input_token_count, 0) + COALESCE(output_token_count, 0)) OVER (
               PARTITION BY lower(requester), date_trunc('hour', timezone('UTC', request_time)) ORDER BY request_time, request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_tokens FROM r)
SELECT request_id, requester_user, period_start, CAST(running_calls AS BIGINT), CAST(running_tokens AS BIGINT),
       CASE WHEN running_calls > 10 AND running_tokens > 20000 THEN 'calls and tokens' WHEN running_calls > 10 THEN 'calls'
            ELSE 'tokens' END AS reason
FROM w WHERE running_calls > 10 OR running_tokens > 20000
"""


def usage_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile latency per endpoint and day, exact."""
    return U.latency_percentiles(Tables(spark, data_dir).endpoint_usage)


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far reviewers agree beyond chance when they rate the same answers."""
    return TR.reviewer_agreement(Tables(spark, data_dir).trace_ratings)


#: Counted votes: the latest valid one per trace, reviewer and schema.
VOTES_SQL = """
WITH opts(schema, opt, idx) AS (VALUES ('answer_quality', 'poor', 1), ('answer_quality', 'fair', 2),
       ('answer_quality', 'good', 3), ('answer_quality', 'excellent', 4), ('grounded_in_data', 'yes', 1), ('grounded_in_data', 'no', 2)),
v AS (SELECT trace_id, reviewer, schema, arg_max_null(idx, (rated_ts, rating_id)) AS idx
      FROM trace_ratings r JOIN opts o ON o.schema = lower(trim(r.name)) AND o.opt = lower(trim(r.value)) GROUP BY 1, 2, 3)
"""

REVIEWER_AGREEMENT_SQL = VOTES_SQL + """
, pairs AS (SELECT a.schema, a.reviewer AS ra, b.reviewer AS rb, a.idx AS x, b.idx AS y
            FROM v a JOIN v b ON a.trace_id = b.trace_id AND a.schema = b.schema AND a.reviewer < b.reviewer),
p AS (SELECT schema, ra, rb, COUNT(*) AS n, COUNT(*) FILTER (WHERE x = y) AS agreed FROM pairs GROUP BY 1, 2, 3),
e AS (SELECT schema, ra, rb, SUM((COUNT(*) FILTER (WHERE x = idx)) * (COUNT(*) FILTER (WHERE y = idx))) OVER (PARTITION BY schema, ra, rb) AS alike
      FROM pairs, (VALUES (1), (2), (3), (4)) o(idx) GROUP BY schema, ra, rb, idx)
SELECT DISTINCT schema, ra, rb, n, agreed, round((agreed / n - alike / (n * n)) / NULLIF(1 - alike / (n * n), 0), 6) FROM p JOIN e USING (schema, ra, rb)
"""


def assistant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly scorecard of the assistant: questions, failures, answer time, tool errors, invented codes, votes."""
    t = Tables(spark, data_dir)
    return TR.weekly_scorecard(t.trace_spans, t.trace_ratings, grounding_check(spark, data_dir))


#: The scorecard without invented codes, which are found by text rules.
WEEKLY_SCORECARD_SQL = VOTES_SQL + """
, s AS (SELECT DISTINCT * FROM trace_spans),
root AS (SELECT *, CAST(date_trunc('week', timezone('UTC', start_ts)) AS DATE) AS week FROM s WHERE parent_id IS NULL
         QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_ts, span_id) = 1),
a AS (SELECT week, COUNT(*) AS traces, COUNT(*) FILTER (WHERE state = 'ERROR') AS failed, COUNT(*) FILTER (WHERE state IS NULL) AS unfinished,
             median(CAST(trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 1000) AS BIGINT)) AS ms FROM root GROUP BY 1),
b AS (SELECT week, COUNT(*) AS calls, COUNT(*) FILTER (WHERE s.state = 'ERROR') AS errors
      FROM s JOIN root USING (trace_id) WHERE s.parent_id IS NOT NULL GROUP BY 1),
c AS (SELECT week, AVG(idx) FILTER (WHERE schema = 'answer_quality') AS quality,
             AVG(CASE idx WHEN 1 THEN 1 ELSE 0 END) FILTER (WHERE schema = 'grounded_in_data') AS grounded FROM v JOIN root USING (trace_id) GROUP BY 1)
SELECT week, traces, failed, unfinished, ms, COALESCE(calls, 0), COALESCE(errors, 0), quality, grounded
FROM a LEFT JOIN b USING (week) LEFT JOIN c USING (week)
"""
