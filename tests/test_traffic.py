"""Traffic counts and leaders on small made-up record tables, including ties and empty input.

All addresses and records here are invented for the tests.
"""

from epistle.operators import replies, traffic
from test_replies import frame, rec, triples

MIN = 60_000
BASE = 1_000_000_000_000


def test_leaders_break_ties_by_name_and_handle_empty_input(spark):
    msgs = [
        rec("1", "zed@x", ["bo@x"], BASE, "a"),
        rec("2", "amy@x", ["al@x"], BASE, "a"),
        rec("3", "zed@x", ["al@x", "bo@x"], BASE, "a"),
        rec("4", "amy@x", ["al@x", "bo@x"], BASE, "a"),
        rec("5", "amy@x", [], BASE, "a"),
    ]
    df = frame(spark, msgs)
    assert [tuple(r) for r in traffic.top_direct_recipient(df).collect()] == [("al@x", 1)]
    assert [tuple(r) for r in traffic.top_broadcaster(df).collect()] == [("amy@x", 1)]
    nothing = frame(spark, [rec("6", "amy@x", [], BASE, "a")])
    assert traffic.top_direct_recipient(nothing).count() == 0
    assert traffic.top_broadcaster(nothing).count() == 0


def test_daily_counts_order_and_null_days(spark):
    msgs = [
        dict(rec("1", "a@x", ["b@x", "c@x"], BASE, "s"), day="2001-03-05"),
        dict(rec("2", "a@x", ["b@x"], None, "s"), day=None),
        dict(rec("3", "c@x", ["b@x"], BASE, "s"), day="2001-03-04"),
    ]
    got = [tuple(r) for r in traffic.daily_counts(frame(spark, msgs)).collect()]
    assert got == [("b@x", "2001-03-04", 1), ("b@x", "2001-03-05", 1), ("b@x", None, 1), ("c@x", "2001-03-05", 1)]


def test_blank_subjects_thread_but_never_word_originals(spark):
    msgs = [
        rec("o", "a@x", ["b@x"], BASE, ""),
        rec("r", "b@x", ["a@x"], BASE + MIN, ""),
        rec("o2", "c@x", ["d@x"], BASE, "   "),
        rec("r2", "d@x", ["c@x"], BASE + MIN, "Re: "),
    ]
    df = frame(spark, msgs)
    assert ("o", "r", MIN) in triples(replies.thread_replies(df))
    assert ("o", "r", MIN) in triples(replies.first_replies(replies.reply_candidates(df)))
    assert triples(replies.word_replies(df)) == set()


def test_mail_to_oneself(spark):
    msgs = [rec("o", "a@x", ["a@x"], BASE, "s"), rec("r", "a@x", ["a@x"], BASE + MIN, "s")]
    df = frame(spark, msgs)
    assert triples(replies.thread_replies(df)) == {("o", "r", MIN)}
    assert sorted(tuple(r) for r in traffic.self_addressed_messages(df).collect()) == [("o", "a@x", 1), ("r", "a@x", 1)]
    pairs = traffic.correspondent_pairs(df).collect()
    assert [(p.sender, p.recipient, p.messages, p.mutual) for p in pairs] == [("a@x", "a@x", 2, True)]
