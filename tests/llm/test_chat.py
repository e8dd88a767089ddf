import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import chat

PATH = os.path.join(os.environ["TOKENIZER_DIR"], chat.TOKENIZER)
# Pieces made up to break the template when they meet.
PIECES = st.lists(st.sampled_from([*"<|[]/\\s>", "INST]", "turn|>", "<|end|>", "</s>", "[INST]", " ", "\n", "é", "🙂", "word"]), max_size=12).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "<|says|>"]), PIECES), min_size=1, max_size=5))
def test_tokens_and_mask_read_back(turns):
    tokenizer = chat.load_tokenizer(PATH)
    text, spans = chat.render(turns)
    encoded = tokenizer.encode(text, add_special_tokens=False)
    mask = chat.loss_mask(np.array(encoded.offsets), spans)
    told, learned = chat.read_back(np.array(encoded.ids), mask, tokenizer)
    assert told == turns == chat.parse(text)
    assert learned == [t for role, t in turns if role == "assistant" and t]


def test_odd_rows(spark):
    # Made-up turns: out of order, repeated, null, and without a conversation.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None), (None, 0, "user", "x"), (None, 1, "user", None)]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = sorted((r.conv_id or 0, chat.parse(r.formatted)) for r in chat.format_conversations(turns, PATH).collect())
    assert got == [(0, [("user", "")]), (0, [("user", "x")]), (1, [("user", "a"), ("assistant", "b"), ("assistant", "b")]), (2, [("", "")])]
    assert chat.conversation_digests(turns.where("false"), PATH).count() == 0


def test_turns_without_a_conversation_are_spread_over_tasks(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(None, 0, "user", f"hello {k}") for k in range(200)], "conv_id long, turn long, role string, text string")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        per_task = chat.format_conversations(turns, PATH).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(joined, before)
    assert sum(r["count"] for r in per_task) == 200 and max(r["count"] for r in per_task) < 100
