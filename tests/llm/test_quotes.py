"""Conversations rebuilt from quoting messages. All messages are made up for the test."""

from paysift.llm.quotes import thread_messages

SCHEMA = "message_id long, text string, hash string, parent long"
MAIL = [
    (1, "Shall we meet on Monday?\n\nThe room is free."),
    (2, "Monday is fine.\n\n> Shall we  meet on MONDAY?\n>\n> The room is free."),
    (3, "Tuesday is better.\n\n>Shall we meet on Monday?"),
    (4, "Then I bring cake.\n\n> Monday is fine.\n>\n> > Shall we meet on Monday?"),
    (5, "Another matter."),
    (6, None),
    (7, "> never written by anyone\n\nHm."),
    (2, "Monday is fine.\n\n> Shall we  meet on MONDAY?\n>\n> The room is free."),
]


def test_replies_follow_what_they_quote(spark):
    messages = spark.createDataFrame([(*m, "h", 9) for m in [*MAIL, (None, "lost")]], SCHEMA)
    for span in (1 << 20, 2):
        got = {r.message_id: r for r in thread_messages(messages, span=span).collect()}
        assert {i: r.parent_id for i, r in got.items()} == {1: None, 2: 1, 3: 1, 4: 2, 5: None, 6: None, 7: None}
        assert {i: r.conversation_id for i, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7}
        assert [got[i].depth for i in (1, 2, 3, 4)] == [0, 1, 1, 2]
        assert [got[i].position for i in (1, 2, 3, 4)] == [0, 1, 2, 3]
        assert got[4].text == "Then I bring cake."
        assert got[7].text == "Hm."
        assert got[6].text == ""


def test_a_long_chain_and_an_empty_table(spark):
    chain = [(0, "message 0", "", 0)] + [(i, f"message {i}\n\n> message {i - 1}", "", 0) for i in range(1, 40)]
    got = thread_messages(spark.createDataFrame(chain, SCHEMA)).collect()
    assert all(r.conversation_id == 0 and r.depth == r.message_id == r.position for r in got)
    assert thread_messages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_deeper_quotes_bridge_lost_and_empty_messages(spark):
    mail = [
        (1, "Who has the key?"),
        (3, "It hangs by the door.\n\n> Ask Kim, maybe.\n> > Who has the key?"),  # what it answers is lost
        (4, None),
        (5, "Found it.\n\n> \n>> It hangs by the\n>> door.\n>>> Ask Kim, maybe.\n>>>> Who has the key?"),  # answers an empty message
    ]
    got = {r.message_id: r for r in thread_messages(spark.createDataFrame([(*m, "h", 9) for m in mail], SCHEMA)).collect()}
    assert {i: r.parent_id for i, r in got.items()} == {1: None, 3: 1, 4: None, 5: 3}
    assert [got[i].text for i in (1, 3, 5)] == ["Who has the key?", "It hangs by the door.", "Found it."]
