"""Routing by what subjects say: phrase rules choose the team, and the type where none matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import keyword_tokens
from ticketlens.model import MESSAGE_ID
from ticketlens.operators.enrich import TeamRules
from ticketlens.session import shared_dir

#: Words from which on a run is cut out as a slice instead of word by word.
LONG_RUN = 16


def phrases_of(subject: Column, sizes: list[int]) -> Column:
    """The different runs of neighbouring words of the given numbers of words, each joined by single
    spaces, in the order of ``sizes`` and then of the subject. A null subject has none."""
    words = F.coalesce(keyword_tokens(subject), F.array().cast("array<string>"))

    def runs(w: Column, size: int) -> Column:
        # A slice copies all the words, so only long runs are cut out by one.
        if size > LONG_RUN:
            every = F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.array_join(F.slice(w, i, size), " "))
        else:
            first = F.slice(w, F.lit(1), F.size(w) - size + 1)
            every = F.transform(first, lambda word, i: F.concat_ws(" ", word, *(F.get(w, i + k) for k in range(1, size))))
        return F.when(F.size(w) >= size, F.array_distinct(every)).otherwise(F.array().cast("array<string>"))

    # The words are named several times below but split once.
    return F.flatten(F.transform(F.array(words), lambda w: F.concat(F.array().cast("array<string>"), *(runs(w, s) for s in sizes))))


def route_by_phrases(tickets: DataFrame, rules: DataFrame, teams: TeamRules) -> DataFrame:
    """Each message's team by the phrases in its subject: the number of rules that match, the phrase
    that decides (most words, then first in the subject), and the team of that phrase's type. Where no
    phrase matches, the message's own type decides.

    ``rules`` has ``phrase`` and ``ticket_type``. Phrases match whole words, whatever their case and
    punctuation; a phrase without a word matches nothing, and of rules for one phrase the smallest type
    counts. Subjects meet the rules in one join, which Spark broadcasts only if the rules are small, so
    there may be any number of them.
    """
    shared_dir(tickets.sparkSession)
    words = keyword_tokens("phrase")
    rules = (
        rules.select(F.array_join(words, " ").alias("phrase"), F.size(words).alias("_size"), "ticket_type")
        .where("_size > 0")
        .groupBy("phrase", "_size")
        .agg(F.min("ticket_type").alias("_rule_type"))
        .withColumn("_rule", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = sorted((r[0] for r in rules.select("_size").distinct().collect()), reverse=True)
    # One entry more per message, so that it stays without a match. It holds its position, which is no
    # phrase and spreads over all tasks.
    own = F.concat_ws(":", F.lit("#"), *MESSAGE_ID)
    rows = tickets.select(F.monotonically_increasing_id().alias("_row"), *MESSAGE_ID, teams.team_of(F.col("type")).alias("_type_team"), "subject")
    said = F.posexplode(F.concat(F.array(own), phrases_of(F.col("subject"), sizes))).alias("_place", "phrase")
    spoken = rows.select("_row", *MESSAGE_ID, "_type_team", said)
    met = spoken.join(rules.select("phrase", "_rule"), "phrase", "left").where("_rule is not null or _place = 0")
    # Rules are numbers here, as an aggregate that keeps texts would sort all its rows. A message without
    # a rule gets a number that no rule has, so that such messages spread over all tasks too.
    decides = F.coalesce(F.min_by("_rule", F.when(F.col("_rule").isNotNull(), F.col("_place"))), -1 - F.col("_row")).alias("_rule")
    routed = met.groupBy("_row", *MESSAGE_ID, "_type_team").agg(F.count("_rule").alias("matches"), decides)
    team = F.when(F.col("matches") > 0, teams.team_of(F.col("_rule_type"))).otherwise(F.col("_type_team"))
    return routed.join(rules, "_rule", "left").select(*MESSAGE_ID, "matches", "phrase", team.alias("support_team"))
