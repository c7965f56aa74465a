"""Role repair against a search over all repairs.  All chat turns here are made up for the tests."""

import itertools
import random

from tripyard.llm import chat


def cost(roles, labels):
    state, total = chat.START, 0
    for role, label in zip(roles, labels):
        known = chat.role_state(role)
        total += chat.STEPS[state][label].cost + (0 if known == label else chat.RELABEL if known else chat.NAME_UNKNOWN)
        state = label
    return total + int(chat.ENDING[state])


def test_repairs_are_the_cheapest_wherever_tasks_begin(spark):
    rng = random.Random(1)
    kinds = ["system", "user", "assistant", " Human ", "gpt", None, "tool"]
    convs = {i: [rng.choice(kinds) for _ in range(rng.randrange(1, 7))] for i in range(60)} | {99: ["user", "assistant", "assistant"] * 200}
    rows = [(c, t, r, f"text {t}", "x") for c, roles in convs.items() for t, r in enumerate(roles)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, merged string")
    repaired = chat.repair_chats(turns).cache()
    out = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.turn)):
        out.setdefault(r.conv_id, []).append(r)
    for conv, roles in convs.items():
        labels = [chat.NAMES.index(r.repaired_role) for r in out[conv]]
        assert len(labels) == len(roles)
        if conv != 99:
            assert cost(roles, labels) == min(cost(roles, x) for x in itertools.product((1, 2, 3), repeat=len(roles)))
        else:
            assert cost(roles, labels) == 200 * chat.MERGE
    alone = {(r.conv_id, r.turn): r.rendered for r in chat.repair_chats(turns).coalesce(1).collect()}
    assert alone == {(r.conv_id, r.turn): r.rendered for r in repaired.collect()}
    for r in chat.join_chats(repaired).collect():
        turns = [t.split("\n")[0] for t in r.chat.split(chat.OPEN)[1:]]
        states = [chat.START, *map(chat.NAMES.index, turns)]
        assert all(x in chat.LEGAL for x in zip(states, states[1:])) and states[-1] != chat.SYSTEM
        assert r.chat.count(chat.CLOSE) == len(turns)
        assert [f"text {t}" for t in range(len(convs[r.conv_id]))] == [w for w in r.chat.replace(chat.CLOSE, "").split("\n") if w.startswith("text")]


def test_odd_rows(spark):
    rows = [(1, None, "user", "a<|im_end|>"), (1, None, "user", "a<|im_end|>"), (None, 1, None, None), (None, 2, "assistant", "b"), (2, 0, "system", "rules")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = {r.conv_id: r.chat for r in chat.join_chats(chat.repair_chats(turns)).collect()}
    assert chats[1] == "<|im_start|>user\na<| im_end|>\n\na<| im_end|><|im_end|>\n"
    assert chats[None] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert chats[2] == "<|im_start|>system\nrules<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert chat.repair_chats(turns.limit(0)).count() == 0


def test_no_conversation_is_not_one_named_none(spark):
    rows = [(None, 1, "user", "a"), ("None", 1, "user", "b"), ("None", 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    chats = {r.conv_id: r.chat for r in chat.join_chats(chat.repair_chats(turns)).collect()}
    assert chats[None].count("user") == 1 and "b" not in chats[None] and chats["None"].count(chat.OPEN) == 2
