"""Formatting preference pairs for training: one shared prompt, two masked completions.

The longest run of turns with which the chosen and the rejected conversation both begin becomes
the prompt and is rendered once. What follows on either side is a completion whose mask marks
the tokens to learn from, those of the assistant's turns.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
PAIRS = ("pair_id long, shared_turns int, prompt string, chosen string, rejected string, prompt_ids array<int>, "
         "chosen_ids array<int>, chosen_mask array<tinyint>, rejected_ids array<int>, rejected_mask array<tinyint>")
COLUMNS = [column.split()[0] for column in PAIRS.split(", ")]
#: Pairs, and characters of their texts, that a task encodes at a time, so that its memory does not grow with its rows.
ROWS_AT_ONCE, CHARS_AT_ONCE = 64, 500_000


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its turns in order, from rows (conv_id, turn, role, text).

    Rows without conv_id or turn are left out; exact repeats count once. If different rows claim
    the same turn, they follow each other by role and text. Null roles and texts become empty.
    """
    rows = turns.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull()).select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("t")).distinct()
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns from the first are the same on both sides."""
    both = F.arrays_zip(chosen.alias("a"), rejected.alias("b"))
    unlike = F.transform(both, lambda t, i: F.when(t.a.eqNullSafe(t.b), F.lit(None)).otherwise(i))
    return F.coalesce(F.array_min(unlike), F.size(chosen))


def _rendered(turns: Column) -> Column:
    """The pieces of text of some turns, each with whether it is learnt."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<|"), t.role, F.lit("|>\n")).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t.text, F.lit("\n")).alias("text"), (t.role == "assistant").alias("learn")))))


def _runs(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, CHARS_AT_ONCE or one text at a time."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > CHARS_AT_ONCE:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def _encoded(encoder, name: str, rows: list[list[dict]]) -> dict[str, pa.Array]:
    """Text, token ids and mask of rows of pieces, as columns named after `name`."""
    pieces = [p for row in rows for p in row]
    ids = [np.array(e.ids, np.int32) for run in _runs([p["text"] for p in pieces])
           for e in encoder.encode_batch_fast(run, add_special_tokens=False)]
    sizes = np.array([len(i) for i in ids], np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int64)]
    lists = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
    return {name: pa.array(["".join(p["text"] for p in row) for row in rows], pa.string()),
            f"{name}_ids": lists(np.concatenate([np.zeros(0, np.int32), *ids])),
            f"{name}_mask": lists(np.repeat(np.array([p["learn"] for p in pieces], np.int8), sizes))}


def format_pairs(pairs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Prompt and completions of rows (pair_id, chosen, rejected), both arrays of (role, text).

    Returns a row per pair: shared_turns, the texts prompt, chosen and rejected, their token ids
    and, for the completions, a mask that is 1 on the assistant's words. If one side ends where
    the other goes on, its completion is empty; if both are the same, both are. A null side
    counts as a conversation without turns. Repeated rows are formatted each.

    `tokenizer` is the path of a `tokenizers` file on every machine, by default
    byte_bpe_50k.json in the folder that the variable TOKENIZER_DIR names there.
    """
    side = lambda name: F.coalesce(F.col(name).cast(TURNS), F.array().cast(TURNS))
    rows = pairs.select(F.col("pair_id").cast("long"), side("chosen").alias("c"), side("rejected").alias("r"))
    rows = rows.withColumn("n", common_turns(F.col("c"), F.col("r")))
    rest = lambda name: _rendered(F.slice(name, F.col("n") + 1, F.size(name)))
    rows = rows.select("pair_id", F.col("n").cast("int").alias("shared_turns"), _rendered(F.slice("c", F.lit(1), F.col("n"))).alias("prompt"),
                       rest("c").alias("chosen"), rest("r").alias("rejected"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        encoder.encode_special_tokens = True
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                out = {"pair_id": part.column("pair_id"), "shared_turns": part.column("shared_turns")}
                for name in ("prompt", "chosen", "rejected"):
                    out |= _encoded(encoder, name, part.column(name).to_pylist())
                yield pa.RecordBatch.from_pydict({c: out[c] for c in COLUMNS})

    return rows.mapInArrow(encode, PAIRS)
