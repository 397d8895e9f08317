"""Tokenize conversations into token ids with a loss mask.

Each turn's text is encoded separately, and the special token ids of the markers are inserted in
between. Text therefore never produces a special token, and no token spans a turn boundary. The mask
is built from prefix sums of the segment lengths. Marker strings inside the text are also escaped,
so that the rendered string is as unambiguous as the ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    length,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floodpulse.llm.frames import sanitize_text
from floodpulse.llm.tokenization import ByteCodec, broadcast_byte_codec
from floodpulse.llm.words import lengths_to_offsets, iter_text_blocks
from floodpulse.operators.joins import attach
from floodpulse.operators.ordering import with_running_total
from floodpulse.storage import materialize

# Overhead in bytes added to each turn's size, which bounds the number of turns in a part.
_TURN_BYTES = 16
_CHARS_PER_BATCH = 1 << 20

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "text": pa.string(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit each role's turns, assigned consecutive ids after the vocabulary.

    An unknown role's name is written between the first two ``other_role`` markers. The loss covers
    the text of ``learned_role`` turns and their closing marker, so that the model learns to stop.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_role: str = "assistant"

    @property
    def markers(self) -> list[str]:
        """All marker strings. Each has at least two characters and no backslash."""
        return list(
            dict.fromkeys(chain([self.begin], *self.roles.values(), self.other_role))
        )


class ChatCodec:
    """Encodes and decodes conversations using a given chat template and vocabulary."""

    def __init__(self, template: ChatTemplate, codec: ByteCodec) -> None:
        self._template, self._codec = template, codec
        self._ids = {
            marker: codec.size + index for index, marker in enumerate(template.markers)
        }
        self._role_of = {
            self._ids[opening]: role for role, (opening, _) in template.roles.items()
        }
        splits = [(re.escape(marker[0]), re.escape(marker[1:])) for marker in self._ids]
        self._plain = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in splits)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in splits)
        )

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each marker, even if already escaped."""
        return self._plain.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def write(
        self, turns: Iterable[tuple[str, str]], continues: bool = False
    ) -> tuple[np.ndarray, np.ndarray, str]:
        """Encode ``(role, text)`` pairs and return the token ids, loss mask and rendered string.

        Set ``continues`` to omit the begin marker when they follow earlier turns of a conversation.
        """
        template = self._template
        segments, loss_indices = [] if continues else [template.begin], []
        for role, text in turns:
            if role in template.roles:
                opening, closing = template.roles[role]
                segments.append(opening)
            else:
                opening, separator, closing = template.other_role
                segments += [opening, self.escape(role), separator]
            if role == template.learned_role:
                loss_indices.append(len(segments))
            segments += [self.escape(text), closing]

        # Escaped text never equals a marker.
        encoded = [
            [self._ids[s]] if s in self._ids else self._codec.encode(s)
            for s in segments
        ]
        offsets = lengths_to_offsets([len(ids) for ids in encoded])
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[loss_indices]] += 1
        mask_deltas[offsets[2:][loss_indices]] -= 1
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
        return ids, mask_deltas[:-1].cumsum() > 0, "".join(segments)

    def read(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, str]]:
        """Decode token ids and yield each turn's role, text and the text selected by the mask."""
        role_start_id, separator_id, _ = (
            self._ids[marker] for marker in self._template.other_role
        )
        custom_role, loss_text = "", ""
        for start, end in pairwise(
            [*np.flatnonzero(ids >= self._codec.size), len(ids)]
        ):
            marker, segment_ids = int(ids[start]), ids[start + 1 : end]
            loss_text += self._decode(segment_ids[mask[start + 1 : end]])
            if marker == role_start_id:
                custom_role = self._decode(segment_ids)
            elif marker == separator_id or marker in self._role_of:
                yield self._role_of.get(marker, custom_role), self._decode(
                    segment_ids
                ), loss_text
                loss_text = ""

    def _decode(self, ids: np.ndarray) -> str:
        return self.unescape(self._codec.decode(ids)) if len(ids) else ""


def format_conversations(
    turns: DataFrame,
    rank_file: str,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    ``rank_file`` is a byte-level BPE vocabulary. Returns ``conv_id``, ``part``, ``input_ids``,
    ``loss_mask``, the rendered ``text`` and ``is_split``. A conversation is one row unless it
    exceeds ``part_bytes``. It is then split at turn boundaries into parts of about that size,
    numbered in ascending order and assembled in different tasks. Parts are not standalone examples:
    concatenating them gives exactly the ids, mask and text of the full conversation. A single turn
    is never split.

    Turns are ordered by ``turn`` with nulls last, with ties broken by role and text. Duplicate rows
    become repeated turns. A null role or text is treated as empty, and rows with a null ``conv_id``
    are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    get_codec = broadcast_byte_codec(turns.sparkSession, rank_file)
    valid_turns = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"), "turn", sanitize_text("role"), sanitize_text()
    )
    order = [asc_nulls_last("turn"), "role", "text"]

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chat_codec = None
        rows = chain.from_iterable(
            block.to_pylist() for block in iter_text_blocks(batches)
        )
        for (conv_id, part), group in groupby(
            rows, lambda row: (row["conv_id"], row["part"])
        ):
            chat_codec = chat_codec or ChatCodec(template, get_codec())
            part_turns = ((row["role"], row["text"]) for row in group)
            yield conv_id, part, *chat_codec.write(part_turns, continues=part > 0)

    def assemble_parts(df: DataFrame, is_split: bool) -> DataFrame:
        sorted_df = (
            df.repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", *order)
            .select("conv_id", "part", "role", "text")
        )
        return _map_rows(sorted_df, encode_partition, _FORMATTED_SCHEMA).withColumn(
            "is_split", lit(is_split)
        )

    turn_size = octet_length("text").cast("long") + octet_length("role") + _TURN_BYTES
    conv_sizes = valid_turns.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized_ids = materialize(conv_sizes.where(col("size") > part_bytes).drop("size"))
    single_part_df = valid_turns.withColumn("part", lit(0))
    if oversized_ids.isEmpty():
        return assemble_parts(single_part_df, False)

    # The input partition id is a tiebreaker, so range partitioning can split even identical rows.
    oversized_df = attach(valid_turns, oversized_ids, ["conv_id"], "semi").withColumn(
        "origin", spark_partition_id()
    )
    offsets_df = with_running_total(
        oversized_df, ["conv_id"], [*order, "origin"], turn_size, "end"
    )
    split_df = offsets_df.withColumn(
        "part", floor((col("end") - turn_size) / part_bytes)
    )
    unsplit_df = attach(single_part_df, oversized_ids, ["conv_id"], "anti")
    return assemble_parts(unsplit_df, False).union(assemble_parts(split_df, True))


def audit_conversations(
    formatted: DataFrame, rank_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode formatted conversations and compute checksums for verifying a lossless round trip.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's role and text with a
    newline after each; ``loss_chars`` and ``loss_sha256``, over the unescaped text selected by the
    mask; ``formatted_chars`` and ``n_tokens``. SHA-256 cannot be parallelized, so the parts of a
    split conversation stream through one task, one at a time. No other rows are shuffled.
    """
    get_codec = broadcast_byte_codec(formatted.sparkSession, rank_file)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chat_codec = None
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        for conv_id, parts in groupby(rows, key=lambda row: row[0].as_py()):
            chat_codec = chat_codec or ChatCodec(template, get_codec())
            yield conv_id, *_audit_conversation(chat_codec, parts)

    def audit(df: DataFrame) -> DataFrame:
        input_df = df.select(
            "conv_id", "input_ids", "loss_mask", length("text").alias("chars")
        )
        return _map_rows(input_df, audit_partition, _AUDIT_SCHEMA)

    split_df = formatted.where("is_split").repartition("conv_id")
    unsplit_df = formatted.where(~col("is_split"))
    return audit(unsplit_df).union(
        audit(split_df.sortWithinPartitions("conv_id", "part"))
    )


def _audit_conversation(
    chat_codec: ChatCodec, parts: Iterable[tuple[pa.Scalar, ...]]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for _, ids, mask, chars in parts:
        formatted_chars += chars.as_py()
        n_tokens += len(ids)
        for role, text, loss_text in chat_codec.read(
            np.asarray(ids.values), np.asarray(mask.values)
        ):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )


def _map_rows(df: DataFrame, make_rows: Callable, schema: pa.Schema) -> DataFrame:
    """Map Arrow batches to row tuples, then rebatch them with a bounded text size per batch."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for row in make_rows(batches):
            if buffered_chars >= _CHARS_PER_BATCH:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffered_chars = [], 0
            buffer.append(row)
            buffered_chars += sum(len(value) for value in row if isinstance(value, str))
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
