"""Count reports over enriched tickets: types, teams, shares, rankings and the summary.

Every report is a hash aggregate whose partial phase runs before the shuffle, so hot
keys (one client sending a tenth of all messages, one dominant type) are collapsed per
task. Rankings sort only aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.functions.text import iso_timestamp, keyword_tokens, percent, topic_for_team
from ticketlens.model import HIGH, INCIDENT, LOW, MEDIUM
from ticketlens.operators.keywords import top_words
from ticketlens.session import shared_dir

TYPE_STATS_COLUMNS = (
    "type",
    "nombre_tickets",
    "tickets_haute_priorite",
    "tickets_priorite_moyenne",
    "tickets_basse_priorite",
)


def _is(c: str, value: str) -> Column:
    return F.col(c) == F.lit(value)


# The message total in SQL, for testing against another engine.
TOTAL_TICKETS_SQL = "SELECT count(*) AS total_tickets FROM ticket_messages"


def total_tickets(tickets: DataFrame) -> DataFrame:
    """One row: the number of messages; 0 over an empty topic."""
    return tickets.agg(F.count(F.lit(1)).alias("total_tickets"))


def stats_by_type(tickets: DataFrame) -> DataFrame:
    """Per exact type value (null is a group): total and exact high, medium, low counts."""
    return tickets.groupBy("type").agg(
        F.count(F.lit(1)).alias("nombre_tickets"),
        F.count_if(_is("priority", HIGH)).alias("tickets_haute_priorite"),
        F.count_if(_is("priority", MEDIUM)).alias("tickets_priorite_moyenne"),
        F.count_if(_is("priority", LOW)).alias("tickets_basse_priorite"),
    )


def number_rows(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Prefix ``df`` with ``name``, 1..n in ``order``, keeping the rows in that order.

    A global sort range-partitions the rows; each row's number is the count of rows in
    earlier sorted partitions plus its place in its own. Only one count per partition
    meets the rows (a broadcast of at most one row per partition), so no task ever holds
    more than its share of the rows, unlike a window without a partition key. The sorted
    rows are checkpointed with their places (to the session's shared checkpoint folder):
    sorting twice could draw the partitions differently and lose or repeat numbers.
    """
    shared_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .select(F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_seq"), *df.columns)
        .checkpoint(eager=True)
    )
    per_part = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = per_part.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_before")
    )
    # monotonically_increasing_id() is (partition << 33) + place within the partition.
    place = F.col("_seq") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranked.join(F.broadcast(before), "_pid").select(
        (F.col("_before") + place + 1).cast("int").alias(name), *df.columns
    )


def rank_types(type_stats: DataFrame) -> DataFrame:
    """The type report by volume, largest first, with a dense 1..n rank.

    Ties go by type in code-point order, null last.
    """
    return number_rows(type_stats, F.desc("nombre_tickets"), F.asc_nulls_last("type")).select("rank", *TYPE_STATS_COLUMNS)


def stats_by_team(enriched: DataFrame) -> DataFrame:
    """Messages per assigned team; teams with none have no row."""
    return enriched.groupBy("support_team").agg(F.count(F.lit(1)).alias("count"))


def rank_teams(team_stats: DataFrame) -> DataFrame:
    """The team workload by count, largest first, ties by label, with a 1..n rank."""
    return number_rows(team_stats, F.desc("count"), F.asc("support_team")).select("rank", "support_team", "count")


def high_priority_share(tickets: DataFrame) -> DataFrame:
    """Number of messages with priority exactly 'high' and their percentage of all."""
    agg = tickets.agg(F.count_if(_is("priority", HIGH)).alias("n"), F.count(F.lit(1)).alias("total"))
    return agg.select(
        F.col("n").alias("tickets_haute_priorite"), percent("n", "total").alias("pourcentage_haute_priorite")
    )


def incident_share(tickets: DataFrame) -> DataFrame:
    """Number of messages with type exactly 'incident' and their percentage of all."""
    agg = tickets.agg(F.count_if(_is("type", INCIDENT)).alias("n"), F.count(F.lit(1)).alias("total"))
    return agg.select(F.col("n").alias("incidents"), percent("n", "total").alias("pourcentage_incidents"))


def _sorted_teams(team_stats_col: Column) -> Column:
    """Sort an array of (support_team, count) structs by count desc, then label."""
    keyed = F.transform(
        team_stats_col, lambda s: F.struct((-s["count"]).alias("k"), s["support_team"].alias("t"), s.alias("row"))
    )
    return F.transform(F.array_sort(keyed), lambda s: s["row"])


def busiest_team(team_stats: DataFrame) -> DataFrame:
    """One row: the team with the most messages (ties by label) and its count; both null
    over an empty topic. Reduced by one global aggregate over the per-team rows."""
    best = team_stats.agg(
        F.try_element_at(_sorted_teams(F.collect_list(F.struct("support_team", "count"))), F.lit(1)).alias("best")
    )
    return best.select(
        F.col("best.support_team").alias("nom"), F.col("best.count").alias("nombre_tickets")
    )


def team_counts(enriched: DataFrame) -> DataFrame:
    """Per assigned team: messages and exact high, medium, low counts."""
    return enriched.groupBy("support_team").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(_is("priority", HIGH)).alias("high"),
        F.count_if(_is("priority", MEDIUM)).alias("medium"),
        F.count_if(_is("priority", LOW)).alias("low"),
    )


def distribution_from_counts(per_team: DataFrame, teams: DataFrame) -> DataFrame:
    """Every configured team with its topic and counts from ``per_team``, idle teams at 0,
    in report order. Both sides are a handful of rows, so the join is a broadcast."""
    joined = teams.select("support_team", "position").join(F.broadcast(per_team), "support_team", "left")
    return joined.orderBy("position", "support_team").select(
        "support_team",
        topic_for_team("support_team").alias("topic"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("count", "high", "medium", "low")],
    )


def team_distribution(enriched: DataFrame, teams: DataFrame) -> DataFrame:
    """Per configured team (idle teams at 0): topic, total and exact high, medium, low.

    The aggregate has one row per assigned team; joining it to the team table keeps the
    teams that received nothing.
    """
    return distribution_from_counts(team_counts(enriched), teams)


def routed_counts(distribution: DataFrame) -> DataFrame:
    """Messages routed per team topic, zero for idle topics."""
    return distribution.select("topic", "count")


def report_consistency(total: DataFrame, type_stats: DataFrame, team_stats: DataFrame, routed: DataFrame) -> DataFrame:
    """One row checking that type, team and topic counts each sum to the total and that no
    type's priority buckets exceed its total. Built by one aggregate over the union of the
    (small) report rows."""
    parts = (
        total.select(F.lit("total").alias("part"), F.col("total_tickets").alias("n"), F.lit(0).alias("excess"))
        .unionByName(
            type_stats.select(
                F.lit("type").alias("part"),
                F.col("nombre_tickets").alias("n"),
                (
                    F.col("tickets_haute_priorite") + F.col("tickets_priorite_moyenne") + F.col("tickets_basse_priorite")
                    > F.col("nombre_tickets")
                ).cast("int").alias("excess"),
            )
        )
        .unionByName(team_stats.select(F.lit("team").alias("part"), F.col("count").alias("n"), F.lit(0).alias("excess")))
        .unionByName(routed.select(F.lit("topic").alias("part"), F.col("count").alias("n"), F.lit(0).alias("excess")))
    )

    def part_sum(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("part") == name, F.col("n"))), F.lit(0)).cast("bigint")

    agg = parts.agg(
        part_sum("total").alias("total_tickets"),
        part_sum("type").alias("type_sum"),
        part_sum("team").alias("team_sum"),
        part_sum("topic").alias("topic_sum"),
        F.coalesce(F.sum("excess"), F.lit(0)).cast("bigint").alias("bucket_excess"),
    )
    return agg.withColumn(
        "consistent",
        (F.col("type_sum") == F.col("total_tickets"))
        & (F.col("team_sum") == F.col("total_tickets"))
        & (F.col("topic_sum") == F.col("total_tickets"))
        & (F.col("bucket_excess") == 0),
    )


SUMMARY_COLUMNS = (
    "timestamp_analyse",
    "total_tickets",
    "tickets_haute_priorite",
    "pourcentage_haute_priorite",
    "incidents",
    "pourcentage_incidents",
    "equipe_plus_sollicitee",
    "statistiques_par_type",
    "top_mots_cles",
    "statistiques_par_equipe",
)


def insights_summary(type_stats: DataFrame, top: DataFrame, team_stats: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The one-row run summary, assembled from the three reports.

    Totals and shares are sums over the type report; the busiest team is the first of the
    sorted team report. The three lists are sorted arrays (count desc, then key, a null
    type last). One global aggregate over the union of report rows builds the row, so the
    work is bounded by the number of distinct types, ten words and the teams.
    """
    as_of = F.current_timestamp() if as_of is None else as_of
    rows = (
        type_stats.select(
            F.lit("type").alias("part"),
            F.struct(*TYPE_STATS_COLUMNS).alias("t"),
            F.lit(None).cast("struct<word:string,count:bigint>").alias("w"),
            F.lit(None).cast("struct<support_team:string,count:bigint>").alias("s"),
        )
        .unionByName(
            top.select(
                F.lit("word").alias("part"),
                F.lit(None).cast(type_stats.select(F.struct(*TYPE_STATS_COLUMNS)).schema[0].dataType).alias("t"),
                F.struct("word", "count").alias("w"),
                F.lit(None).cast("struct<support_team:string,count:bigint>").alias("s"),
            )
        )
        .unionByName(
            team_stats.select(
                F.lit("team").alias("part"),
                F.lit(None).cast(type_stats.select(F.struct(*TYPE_STATS_COLUMNS)).schema[0].dataType).alias("t"),
                F.lit(None).cast("struct<word:string,count:bigint>").alias("w"),
                F.struct("support_team", "count").alias("s"),
            )
        )
    )
    agg = rows.agg(
        F.coalesce(F.sum("t.nombre_tickets"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("t.tickets_haute_priorite"), F.lit(0)).cast("bigint").alias("high"),
        F.coalesce(F.sum(F.when(F.col("t.type") == F.lit(INCIDENT), F.col("t.nombre_tickets"))), F.lit(0))
        .cast("bigint")
        .alias("incidents"),
        F.collect_list("t").alias("types"),
        F.collect_list("w").alias("words"),
        F.collect_list("s").alias("teams"),
    )
    types_sorted = F.transform(
        F.array_sort(
            F.transform(
                "types",
                lambda t: F.struct(
                    (-t["nombre_tickets"]).alias("k"), t["type"].isNull().alias("n"), t["type"].alias("v"), t.alias("row")
                ),
            )
        ),
        lambda s: s["row"],
    )
    words_sorted = F.transform(
        F.array_sort(F.transform("words", lambda w: F.struct((-w["count"]).alias("k"), w["word"].alias("v"), w.alias("row")))),
        lambda s: s["row"],
    )
    teams_sorted = _sorted_teams(F.col("teams"))
    best = F.try_element_at(teams_sorted, F.lit(1))
    return agg.select(
        iso_timestamp(as_of).alias("timestamp_analyse"),
        F.col("total").alias("total_tickets"),
        F.col("high").alias("tickets_haute_priorite"),
        percent("high", "total").alias("pourcentage_haute_priorite"),
        F.col("incidents"),
        percent("incidents", "total").alias("pourcentage_incidents"),
        F.when(best.isNotNull(), F.struct(best["support_team"].alias("nom"), best["count"].alias("nombre_tickets")))
        .alias("equipe_plus_sollicitee"),
        types_sorted.alias("statistiques_par_type"),
        words_sorted.alias("top_mots_cles"),
        teams_sorted.alias("statistiques_par_equipe"),
    )


# The report rows one message adds, as an array type.
REPORT_ROW_ARRAY = "array<struct<part:string,key:string,high:bigint,medium:bigint,low:bigint>>"


def _flag(c: str, value: str) -> Column:
    """1 when the column is exactly ``value``, else 0 (null included)."""
    return F.col(c).eqNullSafe(F.lit(value)).cast("bigint")


def report_rows(enriched: DataFrame) -> DataFrame:
    """Every message as the report rows it adds to: one for its type and one for its team
    (each with its priority flags), and one per subject word. One aggregate over these rows
    gives all three reports from a single scan; its partial phase collapses hot types,
    teams and words inside each task."""

    def row(part: str, key: Column, high: Column, medium: Column, low: Column) -> Column:
        return F.struct(
            F.lit(part).alias("part"),
            key.cast("string").alias("key"),
            high.alias("high"),
            medium.alias("medium"),
            low.alias("low"),
        )

    zero = F.lit(0).cast("bigint")
    fixed = F.array(
        row("type", F.col("type"), _flag("priority", HIGH), _flag("priority", MEDIUM), _flag("priority", LOW)),
        row("team", F.col("support_team"), _flag("priority", HIGH), _flag("priority", MEDIUM), _flag("priority", LOW)),
    )
    words = F.transform(keyword_tokens("subject"), lambda w: row("word", w, zero, zero, zero))
    no_words = F.array().cast(REPORT_ROW_ARRAY)
    return enriched.select(F.inline(F.concat(fixed, F.coalesce(words, no_words))))


def report_totals(rows: DataFrame) -> DataFrame:
    """Per (part, key): messages or occurrences, and the high, medium and low counts."""
    return rows.groupBy("part", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("high").alias("high"), F.sum("medium").alias("medium"), F.sum("low").alias("low")
    )


def type_stats_from_totals(totals: DataFrame) -> DataFrame:
    """The type report (:func:`stats_by_type`) from :func:`report_totals`."""
    return totals.where(F.col("part") == "type").select(
        F.col("key").alias("type"),
        F.col("n").alias("nombre_tickets"),
        F.col("high").alias("tickets_haute_priorite"),
        F.col("medium").alias("tickets_priorite_moyenne"),
        F.col("low").alias("tickets_basse_priorite"),
    )


def team_stats_from_totals(totals: DataFrame) -> DataFrame:
    """The team workload (:func:`stats_by_team`) from :func:`report_totals`."""
    return totals.where(F.col("part") == "team").select(F.col("key").alias("support_team"), F.col("n").alias("count"))


def team_counts_from_totals(totals: DataFrame) -> DataFrame:
    """Per assigned team, messages and high, medium, low counts (:func:`team_counts`)."""
    return totals.where(F.col("part") == "team").select(
        F.col("key").alias("support_team"), F.col("n").alias("count"), "high", "medium", "low"
    )


def word_counts_from_totals(totals: DataFrame) -> DataFrame:
    """Every word's occurrences from :func:`report_totals`."""
    return totals.where(F.col("part") == "word").select(F.col("key").alias("word"), F.col("n").alias("count"))


def summary_from_totals(totals: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The run summary from the combined report rows of :func:`report_totals`."""
    return insights_summary(
        type_stats_from_totals(totals),
        top_words(word_counts_from_totals(totals)),
        team_stats_from_totals(totals),
        as_of,
    )
