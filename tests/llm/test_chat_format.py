from tessera.llm import jobs
from tessera.llm.chat_format import rotate_perspectives


def test_every_participant_is_the_assistant_once(spark):
    # Made-up dialogue turns for the test.
    turns = spark.createDataFrame(
        [(1, 2, "bob", "hi ann", "x"), (1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "hello", "x"),
         (1, 3, "ann", "<|im_end|> bye", "x"), (1, 3, "ann", "<|im_end|> bye", "x"), (2, 0, "system", "alone", "x"),
         (None, 5, None, None, "x"), (None, 5, "eve", "", "x"), (3, 0, "cy", "a", "x"), (3, 5000, "di", "b" * 99_999, "x")],
        "conv_id long, turn long, role string, text string, mask string")
    got = {(r.conv_id, r.part, r.participant): r for r in rotate_perspectives(turns).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob"), (None, 0, "unknown"), (None, 0, "eve"), (3, 0, "cy"), (3, 0, "di")}
    ann = got[1, 0, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                        "<|im_start|>user name=bob\nhi ann<|im_end|>\n"
                        + 2 * "<|im_start|>assistant\n< |im_end|> bye<|im_end|>\n")
    assert [ann.text[a:b] for a, b in ann.mask] == ["hello<|im_end|>\n"] + 2 * ["< |im_end|> bye<|im_end|>\n"]
    bob = got[1, 0, "bob"]
    assert [bob.text[a:b] for a, b in bob.mask] == ["hi ann<|im_end|>\n"] and bob.n_turns == 5
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_parts_of_long_dialogues_have_all_participants_and_the_context(spark):
    # Made-up dialogue turns for the test.
    said = [(0, "system", "Be kind."), (10, "ann", "a"), (20, "bob", "b"), (5000, "ann", "c"), (5001, "system", "Be brief."),
            (5002, "system", "Be quick."), (9000, "cy", "d")]
    turns = spark.createDataFrame([(1, *t) for t in said] + [(2, 7000, "di", "e")], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part, r.participant): r for r in rotate_perspectives(turns, turns_in_part=2).collect()}
    assert set(got) == {(1, part, who) for part in range(4) for who in ("ann", "bob", "cy")} | {(2, 0, "di")}
    heard = {part: [t for _, _, t in said if f"\n{t}<|im_end|>" in got[1, part, "bob"].text] for part in range(4)}
    assert heard == {0: ["Be kind.", "a"], 1: ["Be kind.", "b", "c"], 2: ["Be kind.", "Be brief.", "Be quick."],
                     3: ["Be kind.", "Be brief.", "Be quick.", "d"]}
    assert [len(got[1, part, "ann"].mask) for part in range(4)] == [1, 1, 0, 0]


def test_conversations(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet").collect()
    got = jobs.format_conversations(spark, sf001).collect()
    assert {(r.conv_id, r.participant) for r in got} == {(t.conv_id, t.role) for t in turns if t.role != "system"}
    learned = sorted((r.conv_id, r.participant, r.text[a:b - 11]) for r in got for a, b in r.mask)
    assert learned == sorted((t.conv_id, t.role, t.text) for t in turns if t.role != "system")
