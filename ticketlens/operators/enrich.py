"""Team assignment, priority scoring and the views over the enriched ticket table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.model import (
    DEFAULT_LEVEL,
    DEFAULT_PRIORITY_LEVELS,
    DEFAULT_TEAMS,
    MESSAGE_ID,
    TICKET_FIELDS,
)
from ticketlens.operators.messages import parse_payloads

# Rule tables are configuration, read once into literal expressions so that the lookup
# stays inside generated code. Larger tables are refused rather than collected.
MAX_RULES = 10_000


def _collect_small(table: DataFrame, what: str) -> list:
    rows = table.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"{what} has more than {MAX_RULES} rows; it is meant as a small rule table")
    return rows


@dataclass(frozen=True)
class TeamRules:
    """Ticket type to support team, with one default team for every other type and null."""

    teams: tuple[tuple[str, str, bool, int], ...] = DEFAULT_TEAMS

    @classmethod
    def from_table(cls, support_teams: DataFrame) -> "TeamRules":
        rows = _collect_small(
            support_teams.select("support_team", "ticket_type", "is_default", "position"), "support_teams"
        )
        teams = tuple(
            sorted(
                ((r.support_team, r.ticket_type, bool(r.is_default), int(r.position)) for r in rows),
                key=lambda t: (t[3], t[0]),
            )
        )
        defaults = [t for t in teams if t[2]]
        if len(defaults) != 1:
            raise ValueError(f"support_teams needs exactly one default team, found {len(defaults)}")
        return cls(teams)

    @property
    def default_team(self) -> str:
        return next(t[0] for t in self.teams if t[2])

    @property
    def labels(self) -> list[str]:
        return [t[0] for t in self.teams]

    def team_of(self, ticket_type: Column) -> Column:
        """Exact, case-sensitive lookup of the type; the default team otherwise."""
        mapping: dict[str, str] = {}
        for team, ttype, _, _ in self.teams:
            if ttype is not None:
                mapping.setdefault(ttype, team)
        if not mapping:
            return F.lit(self.default_team)
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        return F.coalesce(F.try_element_at(lookup, ticket_type), F.lit(self.default_team))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            list(self.teams), "support_team string, ticket_type string, is_default boolean, position int"
        )


@dataclass(frozen=True)
class PriorityLevels:
    """Priority text to numeric level; every other value and null gets the default level."""

    levels: tuple[tuple[str, int], ...] = DEFAULT_PRIORITY_LEVELS
    default: int = DEFAULT_LEVEL

    @classmethod
    def from_table(cls, priority_levels: DataFrame) -> "PriorityLevels":
        rows = _collect_small(priority_levels.select("priority", "priority_level"), "priority_levels")
        return cls(tuple((r.priority, int(r.priority_level)) for r in rows))

    def level_of(self, priority: Column) -> Column:
        if not self.levels:
            return F.lit(self.default).cast("int")
        lookup = F.create_map(*[F.lit(x) for kv in self.levels for x in kv])
        return F.coalesce(F.try_element_at(lookup, priority), F.lit(self.default)).cast("int")


def assign_team(tickets: DataFrame, rules: TeamRules) -> DataFrame:
    """Add ``support_team`` from ``type``."""
    return tickets.withColumn("support_team", rules.team_of(F.col("type")))


def score_priority(tickets: DataFrame, levels: PriorityLevels) -> DataFrame:
    """Add ``priority_level`` from ``priority``."""
    return tickets.withColumn("priority_level", levels.level_of(F.col("priority")))


def enrich(messages: DataFrame, rules: TeamRules, levels: PriorityLevels, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages to enriched tickets: id, key, six fields, support_team, priority_level."""
    tickets = parse_payloads(messages, keep=keep)
    return tickets.select(
        *MESSAGE_ID,
        *keep,
        "key",
        *TICKET_FIELDS,
        rules.team_of(F.col("type")).alias("support_team"),
        levels.level_of(F.col("priority")).alias("priority_level"),
    )


def triage_view(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Id, type, priority, team and whole subject of every message, after any ``keep`` columns."""
    return enriched.select(*MESSAGE_ID, *keep, "ticket_id", "type", "priority", "support_team", "subject")


def with_priority(enriched: DataFrame, priority: str) -> DataFrame:
    """Tickets whose priority is exactly ``priority``."""
    return enriched.where(F.col("priority") == F.lit(priority))


def with_type(enriched: DataFrame, ticket_type: str) -> DataFrame:
    """Tickets whose type is exactly ``ticket_type``."""
    return enriched.where(F.col("type") == F.lit(ticket_type))


def team_queue(enriched: DataFrame, team: str) -> DataFrame:
    """One team's queue: the tickets assigned to ``team`` (exact label)."""
    return enriched.where(F.col("support_team") == F.lit(team))


def misrouted(enriched: DataFrame, rules: TeamRules, levels: PriorityLevels) -> DataFrame:
    """Tickets that get another team or level once their type and priority are lower-cased and
    freed of white space at the edges, with the team and level they should have."""
    clean = lambda name: F.btrim(F.lower(name), F.lit(" \t\n\x0b\x0c\r"))
    right = enriched.select(
        *MESSAGE_ID,
        "ticket_id",
        "type",
        "priority",
        "support_team",
        rules.team_of(clean("type")).alias("right_team"),
        "priority_level",
        levels.level_of(clean("priority")).alias("right_level"),
    )
    return right.where((F.col("right_team") != F.col("support_team")) | (F.col("right_level") != F.col("priority_level")))


def preview(triage: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the triage view in topic order (timestamp, partition, offset),
    numbered from 1. Needs a ``timestamp`` column; a top-n, so it runs as one ordered take."""
    first = triage.orderBy("timestamp", *MESSAGE_ID).limit(n)
    order = Window.orderBy("timestamp", *MESSAGE_ID)
    rest = [c for c in first.columns if c != "timestamp"]
    return first.select(F.row_number().over(order).cast("int").alias("row_number"), *rest)
