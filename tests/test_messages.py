"""Decoding, parsing and encoding of messages, with odd payloads."""

from __future__ import annotations

import contextlib
import io
import json

from message_rows import messages, rows_by, ticket

from ticketlens.operators.messages import SEAL, decode_messages, encode_enriched, encode_ticket, parse_payloads
from ticketlens.operators.enrich import PriorityLevels, TeamRules, enrich, with_type
from ticketlens.operators.quality import quarantine

PAYLOADS = [
    ticket(ticket_id="t1", client_id="c1", created_at="2026-03-02T09:00:00.000000", subject="Login Bug.", type="incident", priority="high"),
    '{"type": 1, "priority": 3, "subject": {"a": "é\\n"}}',
    "{'type': 'question', 'priority': 'low'}",
    '{"type": "incident", "type": "feature_request"}',
    '{"Type": "incident", "PRIORITY": "high"}',
    '[{"type": "incident"}]',
    "null",
    "",
    None,
    "plain text",
    '{"type": "incid',
    b'{"type": "\xff\xfe"}',
    '{"type": "\\u00e9t\\u00e9", "priority": " high "}',
    "{}",
]


def test_parse_keeps_every_message_and_reads_fields_exactly(spark):
    parsed = rows_by(parse_payloads(messages(spark, PAYLOADS)), "offset")
    assert len(parsed) == len(PAYLOADS)
    assert parsed[100]["type"] == "incident" and parsed[100]["priority"] == "high"
    # Numbers become their JSON text, nested values compact JSON text.
    assert parsed[101]["type"] == "1" and parsed[101]["priority"] == "3"
    assert json.loads(parsed[101]["subject"]) == {"a": "é\n"}
    # Single quotes are accepted; a repeated name keeps its last value.
    assert parsed[102]["type"] == "question"
    assert parsed[103]["type"] == "feature_request"
    # Names are case-sensitive; escapes are decoded; nothing is trimmed.
    assert parsed[104]["type"] is None and parsed[104]["priority"] is None
    assert parsed[112]["type"] == "été" and parsed[112]["priority"] == " high "
    # Arrays, null, empty, missing, text, truncated and non-UTF-8 payloads give six nulls.
    fields = ("ticket_id", "client_id", "created_at", "subject", "type", "priority")
    for off in (105, 106, 107, 108, 109, 110, 111, 113):
        assert all(parsed[off][f] is None for f in fields), off


def test_decode_turns_bytes_into_text(spark):
    df = messages(spark, ["{}", "", None], keys=[b"abc", b"", None])
    got = rows_by(decode_messages(df), "offset")
    assert (got[100]["key"], got[100]["value"]) == ("abc", "{}")
    assert (got[101]["key"], got[101]["value"]) == ("", "")
    assert (got[102]["key"], got[102]["value"]) == (None, None)
    assert decode_messages(df).columns == ["partition", "offset", "key", "value"]


def test_routed_payload_leaves_out_nulls_and_keeps_order(spark):
    df = messages(spark, ["not json", ticket(ticket_id="t9", type="incident", priority="high")])
    enriched = enrich(df, TeamRules(), PriorityLevels())
    values = rows_by(enriched.select("offset", encode_enriched().alias("value")), "offset")
    assert json.loads(values[100]["value"]) == {"support_team": "Équipe Support Général", "priority_level": 1}
    doc = json.loads(values[101]["value"])
    assert list(doc) == ["ticket_id", "type", "priority", "support_team", "priority_level"]
    assert doc["priority_level"] == 3


def test_published_payload_round_trips(spark):
    df = messages(spark, PAYLOADS)
    tickets = parse_payloads(df)
    published = tickets.select("partition", "offset", encode_ticket().cast("binary").alias("value"))
    # Every published payload holds the six members in order, nulls included.
    for r in published.collect():
        doc = json.loads(r.value.decode("utf-8"))
        assert list(doc) == ["ticket_id", "client_id", "created_at", "subject", "type", "priority"]
    back = parse_payloads(published.selectExpr("partition", "offset", "cast(null as binary) as key", "value"))
    cols = ["partition", "offset", "ticket_id", "client_id", "created_at", "subject", "type", "priority"]
    assert sorted(back.select(cols).collect()) == sorted(tickets.select(cols).collect())


def test_payloads_with_text_after_the_object_are_no_tickets(spark):
    one = '{"type":"incident"}'
    followed = [f"{one}{one}", f"{one},{one}", f"{one} rest", f"{one}] rest", f"{one}}}", f"{one},", f'{one}, {{"{SEAL}": "1"}}] rest']
    alone = [one, f" {one}\n", '{"type":"incident","tags":[{"type":"x"}]}']
    got = parse_payloads(messages(spark, followed + alone)).orderBy("offset").collect()
    assert [r.type for r in got] == [None] * len(followed) + ["incident"] * len(alone)
    assert quarantine(messages(spark, followed + alone)).count() == len(followed)


def test_payloads_are_parsed_once(spark):
    df = messages(spark, PAYLOADS)
    for rows in (parse_payloads(df), enrich(df, TeamRules(), PriorityLevels()), quarantine(df), with_type(parse_payloads(df), "incident")):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            rows.explain()
        assert plan.getvalue().count("from_json(") == 1
