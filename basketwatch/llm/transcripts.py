"""Convert repaired conversations to a table of turns, or to a per-conversation report with a transcript digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from basketwatch.llm.conversations import METRIC_COLUMNS
from basketwatch.operators.skew import rank_within_groups

EMPTY_SHA256 = hashlib.sha256().hexdigest()

_REPORTS_PER_BATCH = 1000


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Flatten :func:`conversations.repair_conversations` output to ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are numbered consecutively from 0. Split conversations are numbered with a range sort, so they never have to
    fit in one task. Rows with a null ``conv_id`` form one conversation, and a conversation with no remaining turns
    produces no rows.
    """
    exploded = F.posexplode("messages").alias("turn", "message")
    messages = parts.select(
        F.struct("conv_id").alias("key"), "part", "is_split", exploded
    )
    split_turns = rank_within_groups(
        messages.where("is_split"), ["key"], ["part", "turn"]
    ).withColumn("turn", F.col("rank") - 1)
    turns = messages.where("NOT is_split").union(split_turns.select(*messages.columns))
    return turns.select("key.conv_id", "turn", "message.*")


def repair_report(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`conversations.repair_conversations` output into metrics and an ``audit`` per ``conv_id``.

    ``repaired_sha256`` is the digest of the transcript, which has one ``role:text`` line per message. Hashing is
    sequential, so the parts of a split conversation are streamed in order through one task, one batch at a time.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message.role, message.text)
    )
    transcripts = parts.select(
        "conv_id",
        "part",
        "is_split",
        *METRIC_COLUMNS,
        "audit",
        F.array_join(lines, "\n").alias("text"),
    )
    unsplit_reports = transcripts.where("NOT is_split").select(
        "conv_id",
        *METRIC_COLUMNS,
        "audit",
        F.sha2("text", 256).alias("repaired_sha256"),
    )
    schema = to_arrow_schema(unsplit_reports.schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        reports = (
            {"conv_id": conv_id, **_summarize_parts(conv_parts)}
            for conv_id, conv_parts in conversations
        )
        while batch := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    sorted_parts = (
        transcripts.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_reports.union(
        sorted_parts.mapInArrow(summarize_partition, unsplit_reports.schema)
    )


def _summarize_parts(parts: Iterable[dict]) -> dict:
    metrics, audits, digest, separator = (
        dict.fromkeys(METRIC_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for part in parts:
        metrics = {name: total + part[name] for name, total in metrics.items()}
        audits.append(part["audit"])
        if part["text"]:
            digest.update((separator + part["text"]).encode())
            separator = "\n"
    return {**metrics, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
