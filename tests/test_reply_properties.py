"""Property checks: the Spark reply definitions equal their plain statements on generated mail."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epistle.operators import replies
from reply_models import first_pairs, thread_pairs, word_pairs
from test_replies import frame, rec, triples

# Made-up addresses and subjects for generated mail.
PEOPLE = ["a@x", "A@x", "b@x", "c@x"]
SUBJECTS = ["s", "Re: s", "re:RE: s", "Fw: s", "", "s t", "t s"]
MINUTE = 60_000

message = st.tuples(
    st.sampled_from(PEOPLE),
    st.lists(st.sampled_from(PEOPLE), max_size=3, unique=True),
    st.one_of(st.none(), st.integers(min_value=0, max_value=90).map(lambda m: 10**12 + m * MINUTE)),
    st.sampled_from(SUBJECTS),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, max_size=25))
def test_definitions_match_statements(spark, drawn):
    msgs = [rec(f"f{i:02d}", s, r, d, subj) for i, (s, r, d, subj) in enumerate(drawn)]
    df = frame(spark, msgs)
    assert triples(replies.thread_replies(df)) == thread_pairs(msgs)
    assert triples(replies.first_replies(replies.reply_candidates(df))) == first_pairs(msgs)
    assert triples(replies.word_replies(df)) == word_pairs(msgs)
    answered = {original for original, _, _ in first_pairs(msgs)}
    silent = {m["filename"] for m in msgs if m["date"] is not None and m["recipients"]} - answered
    assert sorted(r.filename for r in replies.unanswered_messages(df).collect()) == sorted(silent)
