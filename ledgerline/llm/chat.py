"""Rendering conversations for training, once from the view of every participant."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
PART_TURNS = 1024
SCHEMA = "speaker string, text string, targets array<struct<start: int, end: int>>"


def render(turns: list[dict], speaker: str, system_roles: tuple[str, ...] = ("system",)) -> tuple[str, list[dict]]:
    """The dialogue with ``speaker`` as assistant, and the spans of characters to learn from.

    The others are users with their names; system turns stay as they are.  The
    spans cover the speaker's own words and the mark that ends them.  Marks
    within a text are broken up, so a text cannot open or close a turn.
    """
    pieces, targets, at = [], [], 0
    for turn in turns:
        role = turn["role"] or "unknown"
        name = " ".join(role.replace("<|", "< |").split())
        head = "assistant" if role == speaker else "system" if role in system_roles else f"user name={name}"
        start = f"{TURN_START}{head}\n"
        body = (turn["text"] or "").replace("<|", "< |") + TURN_END
        if role == speaker:
            targets.append({"start": at + len(start), "end": at + len(start) + len(body)})
        pieces.append(f"{start}{body}\n")
        at += len(pieces[-1])
    return "".join(pieces), targets


def perspectives(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", system_roles: tuple[str, ...] = ("system",),
                 part_turns: int = PART_TURNS) -> DataFrame:
    """Rows (id, part, speaker, text, targets): every dialogue from each participant's view.

    ``targets`` holds the spans of ``text`` whose tokens count in training.
    Dialogues are cut into parts by turn number, ``part_turns`` each, so a very
    long one is spread over tasks; every participant gets all parts.  Turns are
    ordered by number, role and text.  A NULL role is the participant
    ``unknown``, a NULL text is empty, turns without number form a part of
    their own, and rows with a NULL id form one dialogue.  A dialogue of system
    turns alone gives no rows.
    """
    rows = df.select(F.col(id_col).alias("id"), F.floor(F.col(turn_col) / part_turns).alias("part"),
                     F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("unknown")).alias("role"),
                              F.col(text_col).alias("text")).alias("turn"))
    parts = rows.groupBy("id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    speakers = (rows.where(~F.col("turn.role").isin(*system_roles)).select("id", "turn.role").distinct()
                .select(F.col("id").alias("of"), F.col("role").alias("speaker")))
    views = parts.join(speakers, F.col("id").eqNullSafe(F.col("of"))).select("id", "part", "speaker", "turns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                speaker = some.column(2).to_pylist()
                out = [render(t.as_py(), s, system_roles) for t, s in zip(some.column(3), speaker)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), some.column(2), pa.array([t for t, _ in out], pa.string()),
                     pa.array([m for _, m in out], kind)], ["id", "part", "speaker", "text", "targets"])

    kind = rows.schema["id"].dataType.simpleString()
    return views.mapInArrow(run, f"id {kind}, part bigint, {SCHEMA}")
