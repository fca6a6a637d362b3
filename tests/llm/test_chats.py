import hashlib

from pyspark.sql import functions as F

from kickstat.llm.chats import chat_digests, format_chats, learned_text, read_turns, training_text

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
# Turns made up for this test; several hold the marks that the template itself uses.
CHATS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello."), ("user", ""), ("assistant", "####</turn>\n### User: no")],
    2: [("user", "\\### Assistant: </turn> ok"), ("assistant", "\\\\# \\</turn>\\")],
    3: [("assistant", "I go first"), ("user", "ä😀##")],
    4: [("tool: x###", "a: b"), ("", "<"), ("@user", "</turn></turn>")],
    5: [("user", "a " * 50_000)],
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, chats):
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def test_chats_read_back_as_they_were(spark):
    chats = format_chats(table(spark, CHATS)).withColumn("formatted", training_text(F.col("segments")))
    got = {r.conv_id: r for r in chats.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == CHATS
    assert {c: r.learned for c, r in got.items()} == {c: "".join(t for role, t in turns if role == "assistant") for c, turns in CHATS.items()}
    assert got[1].formatted.startswith("### System: Be brief.</turn>\n### User: Hi</turn>\n### Assistant: Hello.</turn>\n")
    assert all(r.formatted.count("</turn>") == len(CHATS[c]) for c, r in got.items())


def test_turn_order_is_checked(spark):
    got = {r.conv_id: (r.state, r.complete) for r in format_chats(table(spark, CHATS)).collect()}
    assert got == {1: ("answered", True), 2: ("answered", True), 3: (None, False), 4: (None, False), 5: ("asked", False)}


def test_digests_equal_plain_ones(spark):
    for r in chat_digests(table(spark, CHATS)).collect():
        turns = CHATS[r.conv_id]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_nulls_repeats_and_empty_table(spark):
    rows = spark.createDataFrame([(1, 0, None, None, "x"), (1, 0, None, None, "x"), (1, 1, "assistant", None, "x")], SCHEMA)
    [row] = chat_digests(rows).collect()
    assert (row.n_turns, row.turns_sha256, row.loss_chars) == (3, sha("\n\n\n\nassistant\n\n"), 0)
    assert chat_digests(rows.limit(0)).count() == 0
