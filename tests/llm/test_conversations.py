"""Conversation repair against a plain search, and formatting against its source. All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from ragline.llm import conversation_repair as repair
from ragline.llm.chat_format import format_summary, formatted_conversations

CONVERSATIONS = "conv_id long, turn long, role string, text string, row int, edits string"


def plain_repair(symbols) -> tuple[int, str]:
    """Cheapest cost and its first edits in alphabetical order, by a search that keeps both for every state."""

    def insert(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                to = repair.INSERTED[state]
                best[to] = min(best.get(to, (99, "")), (cost + 2, edits + "I"))
        return best

    best = insert({repair.NOTHING: (0, "")})
    for symbol in symbols:
        after = {}
        for state, (cost, edits) in best.items():
            for edit, more, to in repair.moves(symbol, state):
                after[to] = min(after.get(to, (10**9, "")), (cost + more, edits + edit))
        best = insert(after)
    return min(best[state] for state in (repair.NOTHING, repair.ASSISTANT) if state in best)


def test_block_tables_find_the_cheapest_and_first_repair():
    random.seed(4)
    for _ in range(3000):
        symbols = bytes(random.choices(range(9), k=random.randint(1, 13)))
        cost, rows = repair.tables().repair(symbols)
        assert (cost, "".join(edits for edits, _ in rows)) == plain_repair(symbols)


def test_moves_cost_what_the_edits_cost():
    kept_user, cut_off_user = repair.ROLES.index("u") << 1, repair.ROLES.index("u") << 1 | 1
    assert repair.moves(kept_user, repair.NOTHING) == [("D", 3, 0), ("K", 0, repair.USER), ("R", 2, repair.USER)]
    assert repair.moves(cut_off_user, repair.USER) == [("D", 3, repair.USER), ("R", 3, repair.ASSISTANT)]
    assert repair.moves(repair.GONE, repair.USER) == [("D", 3, repair.USER)]


def test_repaired_rows_and_their_summary(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),  # sound
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Well"),  # repeated, cut off, two turns missing
        (3, None, "system", "Be kind. \t"), (3, 5, "assistant", "Yes!"), (3, 6, "assistant", " \n"),  # no question, a blank
        (4, 1, None, None), (4, None, "user", ""),  # nothing left
        (5, 0, "user", "One."), (5, 1, "user", "Two."),  # the second speaks for the assistant
    ]
    script = repair.edit_script(spark.createDataFrame([(*r, 0, "x") for r in rows], CONVERSATIONS))
    got = {r["conv_id"]: tuple(r)[1:8] for r in repair.repair_summary(script).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 1, 4, "KDK"), 3: (0, 1, 0, 0, 2, 5, "KIKD"), 4: (0, 2, 0, 0, 1, 6, "DD"),
        5: (0, 0, 0, 0, 1, 2, "KR"),
    }
    repaired = repair.repaired_conversations(script).orderBy("conv_id", "turn", "row", "step").collect()
    lines = {c: [f"{r['role']}:{r['text']}" for r in repaired if r["conv_id"] == c] for c in got}
    assert lines[3] == ["system:Be kind. \t", "user:", "assistant:Yes!"] and lines[4] == [] and lines[5] == ["user:One.", "assistant:Two."]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair.repair_summary(script).collect()}
    assert digests == {c: sha256("\n".join(found).encode()).hexdigest() for c, found in lines.items()}
    assert repair.repair_summary(repair.edit_script(spark.createDataFrame([], CONVERSATIONS))).count() == 0


def test_every_text_comes_back_from_its_formatted_form(spark):
    texts = ["", "plain", "\\", "a\\", "</turn>", "\\</turn>", "\\\\</turn>\\", "#### x", "\n</turn>\n", "### user: hi\n</turn>\n", "###", "</turn", ": ", None, "é\n", "\\\n"]
    roles = ["user", "assistant", "a: b", "### x", "</turn>", "é\\", "", None, "a b+%"]
    rows = [(i, turn, role, text, 0, "x") for i, role in enumerate(roles) for turn, text in enumerate(texts)]
    rows += [(99, None, "assistant", "same", 0, "x")] * 2
    formatted = formatted_conversations(spark.createDataFrame(rows, CONVERSATIONS))
    got = {r["conv_id"]: r for r in format_summary(formatted).collect()}
    for conversation in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conversation]
        learnt = "".join(text for role, text in turns if role == "assistant")
        read = got[conversation]
        assert read["n_turns"] == len(turns)
        assert read["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (read["loss_chars"], read["loss_sha256"]) == (len(learnt), sha256(learnt.encode()).hexdigest())
    assert formatted_conversations(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_only_texts_with_marks_are_escaped(spark):
    rows = [(1, 0, "user", "a \\ b", 0, ""), (1, 1, "assistant", "see </turn>", 0, "")]
    segments = formatted_conversations(spark.createDataFrame(rows, CONVERSATIONS)).first()["segments"]
    assert "".join(s["text"] for s in segments) == "### user: a \\ b\n</turn>\n### assistant: see \\</turn>\n</turn>\n"
    assert [s["text"] for s in segments if s["learnt"]] == ["see \\</turn>"]
