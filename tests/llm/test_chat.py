"""Conversations from each participant's view."""

from ledgerline.llm import chat

SCHEMA = "conv_id bigint, turn int, role string, text string, speaker string, part int"


def test_every_participant_gets_a_view(spark):
    # An invented dialogue for the test.
    rows = [(1, 2, "Bo b", "Hello <|im_end|>", "x", 0), (1, 0, "system", "Be kind.", "x", 0), (1, 1, "ann", "Hi.", "x", 0),
            (1, 1500, "ann", None, "x", 0), (2, 0, "system", "alone", "x", 0), (3, None, None, "?", "x", 0), (None, 0, "ann", "", "x", 0)]
    got = {(r.id, r.part, r.speaker): r for r in chat.perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 1, "ann"), (1, 0, "Bo b"), (1, 1, "Bo b"), (3, None, "unknown"), (None, 0, "ann")}
    view = got[1, 0, "ann"]
    assert view.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi.<|im_end|>\n"
                         "<|im_start|>user name=Bo b\nHello < |im_end|><|im_end|>\n")
    assert [view.text[s.start:s.end] for s in view.targets] == ["Hi.<|im_end|>"]
    other = got[1, 0, "Bo b"]
    assert [other.text[s.start:s.end] for s in other.targets] == ["Hello < |im_end|><|im_end|>"]
    assert "user name=ann\nHi." in other.text and got[1, 1, "Bo b"].targets == []


def test_all_words_are_learned_once(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    got = chat.perspectives(df).collect()
    learned = sum(s.end - s.start - len(chat.TURN_END) for r in got for s in r.targets)
    assert learned == sum(len(r.text.replace("<|", "< |")) for r in df.where("role <> 'system'").collect())


def test_empty_table(spark):
    assert chat.perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
