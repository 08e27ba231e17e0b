"""Protect personal data through pseudonymization of published logs, client erasure and retention limits.

Erasure and retention end with `Store.purge`, which deletes obsolete files written by the current run. It never
deletes files from earlier runs, so both return those folders for the store's owner to remove.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.aliases import pseudonymize
from footfall.functions.clock import date_partition, utc_date
from footfall.functions.statuses import is_success
from footfall.functions.urls import strip_query_string
from footfall.operators.engagement import client_totals, rank_clients, ranking_cte
from footfall.operators.joins import look_up
from footfall.operators.sessions import sessionize, sessions_cte
from footfall.plans.ingest import REQUESTS
from footfall.plans.session_table import SESSIONS
from footfall.sources.access_log import (
    PARSED_LOG_CTE,
    is_well_formed,
    parse_log,
    read_log_table,
)
from footfall.sources.deliveries import split_by_delivery_date
from footfall.sources.requests import REQUEST_HITS_CTE
from footfall.sources.tables import SCHEMAS, read_table
from footfall.storage.files import Folder
from footfall.storage.scratch import (
    materialize,
    materialize_and_measure,
    output_path,
    scratch_scope,
)
from footfall.storage.store import Batch, Store, Table

logger = logging.getLogger(__name__)

RANKING = Table(
    "ranking",
    "client_ip string, session_count bigint, total_session_ms bigint, rank_no bigint",
)
RECENT_REQUESTS = Table(
    "recent_requests", SCHEMAS["requests"], lambda: date_partition(F.unix_millis("ts"))
)
# Late-arriving requests append extra rows for a date, so readers must sum by key.
PAGE_SUMMARY = Table(
    "page_summary",
    "log_date date, page string, elb_status_code int, request_count bigint, hit_count bigint, sent_bytes bigint",
    partition=lambda: F.col("log_date"),
)

_SUMMARY_KEY = ("log_date", "page", "elb_status_code")
_SUMMARY_VALUES = ("request_count", "hit_count", "sent_bytes")


def publish_pseudonymized_logs(lines: DataFrame, secret: str, path: str) -> DataFrame:
    """Write the well-formed lines as log files under ``path``, with client IPs and visitor tokens pseudonymized.

    Returns them as ``published_line``, with ``file_id``, ``line_no`` and ``client_alias``. Malformed lines could hold
    an IP address anywhere, so they are excluded; their count is logged and written to ``_withheld``.
    """
    Folder(lines.sparkSession, path).require_new()
    fields = F.split("log_line", " ", 14)
    client_alias = F.col("client_alias")

    def pseudonymize_field(field: Column, index: Column) -> Column:
        # The client endpoint is the third space-delimited field; the thirteenth starts with the URL.
        endpoint = F.concat(client_alias, F.substr(field, F.length("client_ip") + 1))
        url = F.concat(
            _pseudonymize_url_tokens(F.col("url"), secret),
            F.substr(field, F.length("url") + 1),
        )
        return F.when(index == 2, endpoint).when(index == 12, url).otherwise(field)

    client_ip = F.when(is_well_formed(), F.col("client_ip"))
    parsed = parse_log(lines).withColumn(
        "client_alias", pseudonymize(client_ip, secret)
    )
    line = F.when(
        is_well_formed(), F.array_join(F.transform(fields, pseudonymize_field), " ")
    ).alias("published_line")
    published, metrics = materialize_and_measure(
        parsed.select("file_id", "line_no", client_alias, line),
        withheld=F.count_if(client_alias.isNull()),
    )
    published = published.filter(client_alias.isNotNull())
    published.select("published_line").write.text(path)
    Folder(lines.sparkSession, path).write_text("_withheld", f"{metrics['withheld']}\n")
    if metrics["withheld"]:
        logger.warning("Withheld %d malformed lines from %s", metrics["withheld"], path)
    return published


def _pseudonymize_url_tokens(url: Column, secret: str) -> Column:
    def pseudonymize_param(param: Column) -> Column:
        pseudonymized = F.concat(
            F.substring(param, 1, 4), pseudonymize(F.substr(param, F.lit(5)), secret)
        )
        return F.when(param.rlike(r"(?is)\Avid=."), pseudonymized).otherwise(param)

    query = F.get(F.split(url, r"\?", 2), 1)
    return F.concat_ws(
        "?",
        strip_query_string(url),
        F.array_join(F.transform(F.split(query, "&"), pseudonymize_param), "&"),
    )


def load_history(batch: Batch, lines: DataFrame) -> None:
    """Write `REQUESTS`, `SESSIONS` and `RANKING`. Skip the quarantine, since its rows can't be erased by client."""
    requests = batch.replace(REQUESTS, parse_log(lines).filter(is_well_formed())).rows
    sessions = materialize(sessionize(requests.filter(is_success())))
    batch.replace(SESSIONS, sessions)
    batch.replace(RANKING, rank_clients(client_totals(sessions)))


def erase_client_requests(store: Store, erasures: DataFrame) -> list[str]:
    """Erase each ``client_ip``'s requests and derived data up to ``until_ms``, and return the unpurged folders.

    Only affected date partitions are rewritten, and only affected clients are re-sessionized from the stored
    requests. The call is idempotent: a rerun completes an interrupted run and is otherwise a no-op.
    """
    with scratch_scope():
        erasures = materialize(
            erasures.groupBy("client_ip").agg(F.max("until_ms").alias("until_ms"))
        )
        rows_to_erase = look_up(store.read(REQUESTS), erasures, "client_ip").filter(
            "time_ms <= until_ms"
        )
        affected_client_days, metrics = materialize_and_measure(
            rows_to_erase.select(
                "client_ip", REQUESTS.partition_key().alias("day")
            ).distinct(),
            days=F.collect_set("day"),
        )
        if metrics["days"]:
            batch = store.begin("erasure")
            _apply_erasures(
                batch,
                materialize(erasures.join(affected_client_days, "client_ip", "semi")),
                metrics["days"],
            )
            batch.forget(batch.id)
            store.commit(batch)
    return store.purge()


def _apply_erasures(batch: Batch, erasures: DataFrame, days: list[str]) -> None:
    store = batch.store
    is_retained = F.isnull("until_ms") | (F.col("time_ms") > F.col("until_ms"))
    batch.replace(
        REQUESTS,
        look_up(store.read(REQUESTS, days), erasures, "client_ip", "left").filter(
            is_retained
        ),
        days,
    )

    # An erasure removes a client's history up to a cutoff, so only sessions starting at or before it change.
    stale_sessions, metrics = materialize_and_measure(
        store.read(SESSIONS).join(erasures, "client_ip").filter("start_ms <= until_ms"),
        days=F.collect_set(SESSIONS.partition_key()),
    )
    rebuild_ranges = stale_sessions.filter("end_ms > until_ms").select(
        "client_ip", "until_ms", F.col("end_ms").alias("last_ms")
    )
    hits = look_up(
        store.read(REQUESTS).filter(is_success()), rebuild_ranges, "client_ip"
    )
    rebuilt_sessions = sessionize(
        hits.filter("time_ms > until_ms AND time_ms <= last_ms")
    ).select(SESSIONS.columns())
    unchanged_sessions = store.read(SESSIONS, metrics["days"]).join(
        stale_sessions, ["client_ip", "start_ms"], "anti"
    )
    rewritten_sessions = batch.replace(
        SESSIONS, unchanged_sessions.unionByName(rebuilt_sessions), metrics["days"]
    ).rows

    sessions = store.read(
        SESSIONS, set(store.partitions(SESSIONS)) - set(metrics["days"])
    ).union(rewritten_sessions)
    affected_client_sessions = sessions.join(erasures, "client_ip", "semi").withColumn(
        "duration_ms", F.col("end_ms") - F.col("start_ms")
    )
    unchanged_totals = (
        store.read(RANKING).join(erasures, "client_ip", "anti").drop("rank_no")
    )
    batch.replace(
        RANKING,
        rank_clients(
            unchanged_totals.union(
                client_totals(affected_client_sessions).select(unchanged_totals.columns)
            )
        ),
    )


def load_with_retention(
    store: Store, requests: DataFrame, retention_days: int
) -> list[str]:
    """Load ``requests`` by delivery date, keep ``retention_days`` of detail rows, and return the unpurged folders.

    Expired rows are aggregated and dropped in one batch, and their files are deleted afterwards. A run can therefore
    be interrupted at any point: the next run skips completed dates and purges again.
    """
    unpurged_folders = []
    for day, daily_requests in split_by_delivery_date(requests):
        store.apply(
            day,
            retain,
            daily_requests,
            date.fromisoformat(day) - timedelta(retention_days),
        )
        unpurged_folders = store.purge()
    return unpurged_folders


def retain(batch: Batch, requests: DataFrame, expired_until: date) -> None:
    """Add ``requests`` to `RECENT_REQUESTS`, rolling up rows dated ``expired_until`` or earlier into `PAGE_SUMMARY`."""
    store = batch.store
    cutoff_date = max(expired_until.isoformat(), store.note("expired_until", ""))
    batch.note("expired_until", cutoff_date)
    expired_days = [
        day for day in store.partitions(RECENT_REQUESTS) if day <= cutoff_date
    ]
    is_expired = RECENT_REQUESTS.partition_key() <= cutoff_date
    batch.append(
        PAGE_SUMMARY,
        _aggregate_by_page(
            store.read(RECENT_REQUESTS, expired_days).unionByName(
                requests.filter(is_expired)
            )
        ),
    )
    batch.replace(RECENT_REQUESTS, requests.filter(~is_expired), expired_days)


def _aggregate_by_page(requests: DataFrame, *extra_aggs: Column) -> DataFrame:
    keyed_requests = requests.withColumns(
        {"log_date": utc_date(F.unix_millis("ts")), "page": strip_query_string("url")}
    )
    aggs = F.count("*"), F.count_if(is_success()), F.zeroifnull(F.sum("sent_bytes"))
    aliased_aggs = [
        agg.alias(name) for name, agg in zip(_SUMMARY_VALUES, aggs, strict=True)
    ]
    return keyed_requests.groupBy(*_SUMMARY_KEY).agg(*aliased_aggs, *extra_aggs)


def pseudonymize_access_log(
    spark: SparkSession,
    data_dir: str,
    secret: str = "demo-secret",
    output: str | None = None,
) -> DataFrame:
    """Publish ``access_log`` with client IPs and visitor tokens pseudonymized. Pass your own secret in production."""
    return publish_pseudonymized_logs(
        read_log_table(spark, data_dir), secret, output_path(spark, output)
    )


def erase_client_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store ``access_log``, erase each reviewed client's history up to its review, and summarize remaining clients."""
    store = Store(spark, output_path(spark, output))
    with scratch_scope():
        store.apply("access_log", load_history, read_log_table(spark, data_dir))
    reviews = read_table(spark, data_dir, "client_reviews")
    erase_client_requests(
        store,
        reviews.select("client_ip", F.unix_millis("reviewed_at").alias("until_ms")),
    )

    aggs = F.count("*").alias("request_count"), F.min("time_ms").alias("first_ms")
    clients = store.read(REQUESTS).groupBy("client_ip").agg(*aggs)
    return clients.join(store.read(RANKING), "client_ip", "left").fillna(
        {"session_count": 0, "total_session_ms": 0}
    )


def expire_old_requests(
    spark: SparkSession,
    data_dir: str,
    retention_days: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Load ``requests`` daily under a retention limit, and report page metrics from the detail and summary tiers."""
    store = Store(spark, output_path(spark, output))
    load_with_retention(store, read_table(spark, data_dir, "requests"), retention_days)
    detail = _aggregate_by_page(
        store.read(RECENT_REQUESTS), F.count_distinct("client_ip").alias("client_count")
    )
    summary = (
        store.read(PAGE_SUMMARY)
        .groupBy(*_SUMMARY_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUMMARY_VALUES))
    )
    combined = detail.unionByName(summary, allowMissingColumns=True)
    tier = F.when(F.isnull("client_count"), "summary").otherwise("detail").alias("tier")
    return combined.select(*_SUMMARY_KEY, tier, *_SUMMARY_VALUES, "client_count")


ERASE_CLIENT_HISTORY_SQL = f"""
WITH {PARSED_LOG_CTE},
remaining AS (
    SELECT * FROM parsed p WHERE reject_reason IS NULL AND NOT EXISTS (
        FROM client_reviews r WHERE r.client_ip = p.client_ip AND p.time_ms * 1000 <= epoch_us(reviewed_at))),
remaining_hits AS (SELECT * FROM remaining WHERE elb_status_code = 200 AND backend_status_code = 200),
{sessions_cte("remaining_hits")}, {ranking_cte()}
SELECT client_ip, request_count, first_ms, coalesce(session_count, 0) AS session_count,
       coalesce(total_session_ms, 0) AS total_session_ms, rank_no
FROM (SELECT client_ip, count(*) AS request_count, min(time_ms) AS first_ms FROM remaining GROUP BY ALL)
LEFT JOIN ranking USING (client_ip)"""

EXPIRE_OLD_REQUESTS_SQL = f"""
WITH {REQUEST_HITS_CTE},
today AS (SELECT CAST(make_timestamp(max(epoch_us(delivered_at))) AS DATE) AS day FROM requests)
SELECT log_date, page, elb_status_code, if(day - log_date >= 7, 'summary', 'detail') AS tier, count(*) AS request_count,
       count(*) FILTER (elb_status_code = 200 AND backend_status_code = 200) AS hit_count,
       CAST(coalesce(sum(sent_bytes), 0) AS BIGINT) AS sent_bytes,
       if(day - log_date >= 7, NULL, count(DISTINCT client_ip)) AS client_count
FROM timed, today GROUP BY log_date, page, elb_status_code, day"""
