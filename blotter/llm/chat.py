"""Chat formatting: conversations as token ids with a loss mask over what the assistant says."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

TOKENIZER = "byte_bpe_50k.json"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"

# Control strings of this and other common chat templates. Inside a text, a backslash after the first character disarms them.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_DISARMED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """Disarm control strings by one more backslash; ``unescape`` takes it away again."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _DISARMED.sub(r"\1\2\3", text)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, with the template's marks as tokens of their own that no other token can run across."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.post_processor = None
    tokenizer.no_truncation()
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (TURN, SAYS, END)])
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The whole conversation as one text, and the sorted spans (start, end) of what the learned role says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, said = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == LEARNED_ROLE and said:
            spans.append((at + len(head), at + len(head) + len(said)))
        parts += [head, said, END]
        at += len(head) + len(said) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """True for each token (start, end) that lies in one of the sorted spans, found by binary search."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    span = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
    return (span >= 0) & (offsets[:, 0] < spans[span, 1])


def parse(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a rendered conversation holds."""
    return [tuple(map(unescape, turn.split(SAYS))) for turn in text.removeprefix(TURN).removesuffix(END).split(END + TURN)]


def read_back(ids: np.ndarray, mask: np.ndarray, tokenizer: Tokenizer) -> tuple[list[tuple[str, str]], list[str]]:
    """Turns, and the texts under the mask, decoded from tokens alone."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    learned = [tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(edges[::2], edges[1::2])]
    return parse(tokenizer.decode(ids.tolist(), skip_special_tokens=False)), [unescape(t) for t in learned]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple[str, str]]]]:
    """Whole conversations from rows sorted by conversation, which may go on in the next batch; a row without one stands alone."""
    current, turns = None, []
    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conv is None or conv != current):
                yield current, turns
                turns = []
            current = conv
            turns.append((role or "", text or ""))
    if turns:
        yield current, turns


def _format(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def flush(done: list) -> pa.RecordBatch:
        columns = [pa.array([d[k] for d in done], t) for k, t in enumerate(
            [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())])]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "token_ids", "loss_mask"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(path)
        done, chars = [], 0
        for conv, turns in _conversations(batches):
            text, spans = render(turns)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            done.append((conv, text, np.array(encoded.ids, np.int32), loss_mask(np.array(encoded.offsets).reshape(-1, 2), spans)))
            if (chars := chars + len(text)) > 2_000_000:
                yield flush(done)
                done, chars = [], 0
        if done:
            yield flush(done)
    return run


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id``, ``formatted``, ``token_ids`` and ``loss_mask`` for each conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text. Turns go by number, null first;
    equal numbers go by role, then text, and repeated rows repeat. A null role
    or text counts as empty. Each row without a conv_id is a conversation of its
    own, since nothing tells which belong together. Other columns are not read. ``tokenizer`` is the path of a byte-level
    tokenizer file that every executor can read.

    Control strings inside texts are escaped, so that what a user types never
    opens or ends a turn; ``parse`` and ``read_back`` undo this. The mask covers
    all tokens of what the assistant says and no others.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"),
                        F.col("text").cast("string").alias("text"))
    # Rows without a conversation are spread by all they hold.
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    return (rows.repartition("conv_id", alone).sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(_format(tokenizer), "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>"))


def _digests(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            rows = []
            for ids, mask in zip(batch.column("token_ids"), batch.column("loss_mask")):
                turns, learned = read_back(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False), tokenizer)
                rows.append((len(turns), "".join(f"{r}\n{t}\n" for r, t in turns), "".join(learned)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.string()), batch.column("formatted")],
                ["conv_id", "n_turns", "turns", "loss", "formatted"])
    return run


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format conversations and return digests of what their tokens and masks say, to hold against the source."""
    told = format_conversations(turns, tokenizer).mapInArrow(
        _digests(tokenizer), "conv_id long, n_turns long, turns string, loss string, formatted string")
    return told.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
