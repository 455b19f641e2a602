"""Format conversations for training, with a loss mask over the assistant's words.

A whole conversation is rendered as one text and encoded once. Tokens carry
byte offsets, and the assistant's sorted spans are intersected with them by
binary search, so the mask fits the text to the byte even where a token
reaches over the end of a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from kestrel.llm.byte_bpe import ByteBpe, load

#: A turn is HEAD, role, ": ", text, END. A backslash before a control string makes it plain text.
HEAD, END = "### ", "</turn>\n"
CONTROL = re.compile(r"\\|###|</turn>")
ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
TURN = re.compile(r"### ((?:\\.|[^\\:])*+): ((?:\\.|[^\\<]|<(?!/turn>))*+)</turn>\n", re.S)
LEARNED_ROLE = "assistant"


def escape(text: str, control: re.Pattern = CONTROL) -> str:
    """Mark control strings in a text as plain text."""
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """Formatted conversation and the byte spans (start, end) of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{HEAD}{escape(role, ROLE_CONTROL)}: ", escape(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role == LEARNED_ROLE:
            spans.append((start, at))
        at += len(END)
        parts += [head, body, END]
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def token_mask(bpe: ByteBpe, token_ids: bytes, spans: np.ndarray) -> np.ndarray:
    """For each token, the bytes (start, end) of it that lie in a span; both 0 outside the spans.

    A token lies in one span at most, since spans are further apart than a token is long.
    """
    ends = np.cumsum(bpe.lengths[np.frombuffer(token_ids, "<u4")])
    starts = np.r_[0, ends[:-1]] if len(ends) else ends
    spans = spans[spans[:, 0] < spans[:, 1]]
    if not len(spans):
        return np.zeros((len(ends), 2), np.int64)
    near = np.minimum(np.searchsorted(spans[:, 1], starts, "right"), len(spans) - 1)
    low, high = np.maximum(starts, spans[near, 0]), np.minimum(ends, spans[near, 1])
    return np.stack([low, high], axis=1) * (low < high)[:, None]


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(turns: DataFrame, rank_file: str) -> DataFrame:
    """Format each conversation from its turns (conv_id, turn, role, text).

    Returns conv_id, formatted, token_ids (packed little-endian unsigned 32-bit
    integers) and loss_spans (packed 64-bit start and end of the learned bytes
    of each token). Turns are ordered by turn, then role and text, nulls first;
    repeated rows stay. Null roles and texts count as empty. Rows with a null
    conv_id form one conversation. Other columns are ignored.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = source.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    grouped = grouped.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(rank_file)
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                rendered = [render(list(zip(roles, texts))) for roles, texts in
                            zip(batch.column("roles").to_pylist(), batch.column("texts").to_pylist())]
                packed = bpe.encode([text for text, _ in rendered])
                masks = [token_mask(bpe, ids, spans).astype("<i8").tobytes() for ids, (_, spans) in zip(packed, rendered)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), pa.array([text for text, _ in rendered], pa.string()),
                     pa.array(packed, pa.binary()), pa.array(masks, pa.binary())],
                    ["conv_id", "formatted", "token_ids", "loss_spans"])

    return grouped.mapInArrow(run, StructType([
        turns.schema["conv_id"], StructField("formatted", StringType()), StructField("token_ids", BinaryType()),
        StructField("loss_spans", BinaryType())]))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn counts, digests of turns and of the text under the loss mask."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, mask in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns, data = parse(text), text.encode()
                spans = np.frombuffer(mask, "<i8").reshape(-1, 2)
                loss = unescape(b"".join(data[a:b] for a, b in spans[spans[:, 1] > 0].tolist()).decode())
                rows.append((len(turns), _digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(loss), _digest(loss), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(column, pa.string() if n in (1, 3) else pa.int64()) for n, column in enumerate(columns))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, StructType([
        formatted.schema["conv_id"], StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
        StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType())]))
