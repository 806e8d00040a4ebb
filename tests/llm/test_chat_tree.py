"""Conversations laid out as prefix trees and read back; all turns are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodgeflow.llm import byte_bpe, chat_tree, jobs

TURNS = "conv_id long, turn long, role string, text string, path string, depth string"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def conversations(spark, turns: dict[int | None, list[tuple]]):
    rows = [(n, at, role, text, "clash", "clash") for n, said in turns.items() for at, (role, text) in enumerate(said)]
    return spark.createDataFrame(rows, TURNS).repartition(4)


pieces = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "</s>", "<s>", "[INST]", "[/INST]", "[ROLE]", "x", "\n", "é"])).map("".join)


@given(role=st.one_of(st.sampled_from(["user", "assistant", "system", ""]), pieces), text=pieces)
def test_turns_read_back(role, text):
    formatted = chat_tree.format_turn(role, text)
    assert chat_tree.parse_turn("".join(formatted)) == (role, text)
    assert not any(control in formatted[1] for control in ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"))


def test_shared_turns_stand_once_and_are_attended_to(spark, ranks):
    first, answer = ("user", "How far is the moon?"), ("assistant", "Far.")
    said = {
        1: [first, answer, ("user", "And the sun?"), ("assistant", "Farther.")],
        2: [first, answer, ("user", "Thanks")],
        3: [first, ("assistant", "384,400 km")],
        4: [first, answer],
        5: [("system", "Be brief."), first, answer],
        6: [first, answer, ("user", "Thanks")],
    }
    rows = chat_tree.format_conversations(conversations(spark, said).coalesce(1), ranks).collect()
    assert sum(row["token_ids"] is not None for row in rows) == len({tuple(turns[: n + 1]) for turns in said.values() for n in range(len(turns))})
    tokenizer = chat_tree.TurnTokenizer(ranks)
    for sequence in {row["sequence_id"] for row in rows}:
        own = [row for row in rows if row["sequence_id"] == sequence]
        ids = b"".join(row["token_ids"] for row in own if row["token_ids"] is not None)
        positions = np.full(len(ids) // 4, -1)
        for row in own:
            if row["token_ids"] is not None:
                assert row["position"] == sum(span["end"] - span["start"] for span in row["attends"])
                positions[row["offset"] : row["offset"] + row["length"]] = row["position"] + np.arange(row["length"])
        for row in own:
            if row["token_ids"] is None:
                spans = [(span["start"], span["end"]) for span in row["attends"]]
                text = tokenizer.decode(b"".join(ids[4 * start : 4 * end] for start, end in spans))
                assert text == "".join("".join(chat_tree.format_turn(*turn)) for turn in said[row["conv_id"]])
                assert np.concatenate([positions[start:end] for start, end in spans]).tolist() == list(range(row["length"]))
    assert Counter(row["conv_id"] for row in rows if row["token_ids"] is None) == Counter(said.keys())


def test_digests_of_odd_and_long_conversations(spark, ranks):
    said = {
        1: [("user", None), ("assistant", None)],
        2: [(None, "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", "é" * 100_000)],
        None: [("assistant", "whose?")],
        **{n: [("user", str(at)) for at in range(n)] + [("assistant", f"end {n}")] for n in (62, 63, 64, 65, 200)},
        7: [("user", "same"), ("user", "same")],
        8: [("user", "same"), ("user", "same")],
    }
    found = {row["conv_id"]: tuple(row)[1:5] for row in jobs.digest_conversations(conversations(spark, said)).collect()}
    for n, turns in said.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert found.pop(n) == (len(turns), sha256(whole.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest())
    assert not found
    assert jobs.digest_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_one_first_turn_spreads_over_tasks(spark, ranks, request):
    said = {n: [("user", "Hello"), ("assistant", f"Hello, number {n}")] for n in range(2000)}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so few rows would otherwise be merged into one task
    request.addfinalizer(lambda: spark.conf.unset(setting))
    rows = chat_tree.format_conversations(conversations(spark, said), ranks, most_tokens=256)
    tasks = {row["task"] for row in rows.selectExpr("shiftright(sequence_id, 33) AS task").distinct().collect()}
    assert len(tasks) > 3
    sizes = rows.where("token_ids IS NOT NULL").groupBy("sequence_id").sum("length").collect()
    assert max(row[1] for row in sizes) < 256 + 40
