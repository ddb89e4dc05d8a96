"""Chats as training windows of bounded length with a loss mask.

Each turn is written as

    <turn ROLE>
    TEXT
    </turn>

with "\\\\" before every backslash and before "<turn" and "</turn" inside a text, so
that markers in a text never end it and the original can be read back.

A long chat becomes several windows, cut between turns.  Prefix sums of the turns'
tokens place each turn in exactly one window as new.  Later windows start with the
system turn again and with a limited history of the turns just before.  The loss
covers the texts of new assistant turns only, so each target counts once.

Sums run per slice of a chat first and windows are joined by (chat, window), so a
chat of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.files import stored
from marketlake.llm.token_counts import count_tokens
from marketlake.workspace import new_folder

SLICE_TURNS = 256
_END = "\n</turn>\n"
_HEAD = re.compile(r"<turn(?: ((?:\\.|[^\\>])*))?>\n", re.DOTALL)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), "<(/?turn)", r"\\<$1")


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def parse_window(text: str) -> Iterator[tuple[str | None, str]]:
    """The turns (role, text) of a window as they were before formatting."""
    at = 0
    while at < len(text):
        head = _HEAD.match(text, at)
        end = text.index(_END, head.end())
        yield None if head[1] is None else unescape(head[1]), unescape(text[head.end():end])
        at = end + len(_END)


def _placed(turns: DataFrame) -> DataFrame:
    """Adds nth (1-based place in the chat), start (tokens of all turns before) and fixed (tokens of a leading system turn)."""
    order = ["turn", "role", "text"]
    inside = Window.partitionBy("conv_id", "slice").orderBy(*order)
    turns = (turns.withColumn("slice", F.coalesce(F.floor(F.col("turn") / SLICE_TURNS), F.lit(-2**60)))
             .withColumn("nth", F.row_number().over(inside))
             .withColumn("start", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")))
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (turns.groupBy("conv_id", "slice").agg(F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("t"),
                                                     F.max(F.when((F.col("nth") == 1) & (F.col("role") == "system"), F.col("tokens"))).alias("s"))
            .select("conv_id", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"),
                    F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t"),
                    F.coalesce(F.first("s").over(Window.partitionBy("conv_id").orderBy("slice")), F.lit(0)).alias("fixed")))
    return (turns.join(sums, ["conv_id", "slice"])
            .withColumn("nth", F.col("nth") + F.col("n")).withColumn("start", F.col("start") + F.col("t")).drop("slice", "n", "t"))


def format_chats(conversations: DataFrame, budget: int = 2048, history: int = 256,
                 tokenizer: str | None = None) -> DataFrame:
    """(conv_id, window, text, loss_spans, n_repeated, n_tokens) from rows (conv_id, turn, role, text).

    ``loss_spans`` are [first, last) places in ``text``, in code points; the first
    ``n_repeated`` turns of a window were new in an earlier one.  Turns stand in
    order of (turn, role, text), nulls first; repeated rows are turns of their own.
    A null text counts as empty; rows without a conv_id are left out.  A window
    exceeds ``budget`` tokens only where the system turn and a single new turn do.
    """
    role = F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), ">", r"\\>")
    turns = (conversations.where(F.col("conv_id").isNotNull())
             .select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("head", F.concat(F.lit("<turn"), F.coalesce(F.concat(F.lit(" "), role), F.lit("")), F.lit(">\n")))
             .withColumn("body", _escaped(F.col("text"))))
    folder = new_folder(conversations.sparkSession, "chat_windows")
    turns = stored(count_tokens(turns.withColumn("whole", F.concat("head", "body", F.lit(_END))), "whole", "tokens", tokenizer)
                   .drop("whole"), f"{folder}/counted")
    # New turns are dealt by their start; all but the last of a deal fit beside the system turn and the history.
    # The last one gets a window of its own where it doesn't fit as well.
    past = F.greatest(F.lit(0), F.least(F.lit(history), F.floor((budget - F.col("fixed")) / 2) - 1))
    stride = F.greatest(F.lit(1), F.least(F.lit(budget // 2), budget - F.col("fixed") - past))
    turns = stored(_placed(turns), f"{folder}/placed").withColumn("deal", F.floor(F.col("start") / stride)).select(
        "conv_id", "deal", "nth", "start", "tokens", "fixed", "head", "body", (F.col("role") == "assistant").alias("target"),
        ((F.col("nth") == 1) & F.coalesce(F.col("role") == "system", F.lit(False))).alias("system"))

    def window(part: int, first, new):
        room = F.least(past, budget - F.col("fixed") - new)  # for history
        return F.struct((2 * F.col("deal") + part).alias("window"), first.alias("first"), room.alias("room"))

    last, total = F.col("last"), F.col("total")
    split = (last["start"] > F.col("first")) & (total + F.when(F.col("deal") > 0, F.col("fixed") + past).otherwise(0) > budget)
    deals = (turns.groupBy("conv_id", "deal").agg(F.min("start").alias("first"), F.max(F.struct("start", "tokens")).alias("last"),
                                                  F.sum("tokens").alias("total"), F.first("fixed").alias("fixed"))
             .select("conv_id", "deal", F.when(split, F.array(window(0, F.col("first"), total - last["tokens"]), window(1, last["start"], last["tokens"])))
                     .otherwise(F.array(window(0, F.col("first"), total))).alias("windows")))
    windows = deals.select("conv_id", F.inline("windows"))
    following = deals.withColumn("next", F.coalesce(F.lead("windows").over(Window.partitionBy("conv_id").orderBy("deal")), F.slice("windows", 1, 0)))
    own = (turns.join(following, ["conv_id", "deal"])
           .withColumn("window", F.array_max(F.filter("windows", lambda w: w["first"] <= F.col("start")))["window"]))
    later = F.filter(F.concat("windows", "next"), lambda w: (w["first"] > F.col("start")) & (w["first"] - F.col("start") <= w["room"]))
    repeated = own.where(~F.col("system")).withColumn("window", F.explode(F.transform(later, lambda w: w["window"])))
    system = (turns.where("system")
              .join(windows.where("window > 0").select("conv_id", "window"), "conv_id"))
    columns = ["conv_id", "window", "nth", "tokens", "head", "body"]
    parts = (own.select(*columns, F.coalesce("target", F.lit(False)).alias("target"), F.lit(0).alias("again"))
             .unionByName(repeated.unionByName(system, allowMissingColumns=True).select(*columns, F.lit(False).alias("target"), F.lit(1).alias("again"))))

    row = F.struct("nth", "head", "body", "target")
    size = F.length
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,last:int>>").alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + size(p["head"]) + size(p["body"]) + len(_END)).alias("at"),
            F.when(p["target"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + size(p["head"])).alias("first"), (a["at"] + size(p["head"]) + size(p["body"])).alias("last")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return (parts.groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list(row)).alias("parts"), F.sum("again").alias("n_repeated"), F.sum("tokens").alias("n_tokens"))
            .select("conv_id", "window", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(_END))), "").alias("text"),
                    spans.alias("loss_spans"), F.col("n_repeated").cast("int"), "n_tokens"))


_REPORT = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, n_windows long")


def restored_chats(windows: DataFrame) -> DataFrame:
    """Reads windows back and returns sizes and digests of each chat.

    ``turns_sha256`` covers role, line end, text and line end of each turn, and
    ``loss_sha256`` all text under the loss mask.  Windows pass one at a time in
    order, so a long chat needs no more memory than a short one.
    """
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, counts, turns, loss = None, [0] * 4, hashlib.sha256(), hashlib.sha256()

        def row() -> pa.RecordBatch:
            n, chars, formatted, seen = counts
            values = (chat, n, turns.hexdigest(), chars, loss.hexdigest(), formatted, seen)
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in _REPORT.split(", ")])

        done: list[pa.RecordBatch] = []
        for batch in batches:
            for r in batch.to_pylist():
                if r["conv_id"] != chat:
                    if chat is not None:
                        done.append(row())
                    chat, counts, turns, loss = r["conv_id"], [0] * 4, hashlib.sha256(), hashlib.sha256()
                for k, (role, text) in enumerate(parse_window(r["text"])):
                    if k >= r["n_repeated"]:
                        turns.update(f"{role or ''}\n{text}\n".encode())
                        counts[0] += 1
                for span in r["loss_spans"]:
                    target = unescape(r["text"][span["first"]:span["last"]])
                    loss.update(target.encode())
                    counts[1] += len(target)
                counts[2] += len(r["text"])
                counts[3] += 1
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if chat is not None:
            yield row()

    return (windows.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "window")
            .select("conv_id", "text", "n_repeated", "loss_spans").mapInArrow(restore, _REPORT))
