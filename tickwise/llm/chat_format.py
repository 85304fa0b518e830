"""Chat training examples, one for every assistant turn.

Each assistant turn becomes an example of its own: all turns before it are context and only
its reply is trained on. Turns are marked by control strings; the same strings inside a text
are escaped reversibly, so an example can always be read back into its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.columns import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
#: What opens a control string, with any escapes already in front of its bar.
CONTROL = r"<(\\*)\|"


def escape_control(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|``, so no control string is left."""
    return F.regexp_replace(text, CONTROL, r"<$1\\|")


def unescape_control(text: Column) -> Column:
    """Undo :func:`escape_control`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples of the conversations in ``turns`` (``conv_id, turn, role, text``).

    One row per example: ``conv_id``, ``example`` (from 0), ``text``, and ``loss_start`` and
    ``loss_length``, the code points of ``text`` that are trained on: the escaped text of the
    last turn. Turns after the last assistant turn form one more example with nothing to
    train on, so the output holds every turn.

    Turns are ordered by ``turn``, null first, ties by role and text; repeated rows stay. A null
    text or role is empty. Rows with a null ``conv_id`` form one conversation. Other columns
    are not read. A conversation is one training text, so its turns are gathered in one row.
    """
    marked = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            escape_control(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("t"),
    )
    conversations = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # A role is one line of the mark-up; url-encoding leaves ordinary names as they are.
    rendered = F.transform(
        "turns",
        lambda t: F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n"), t["text"], F.lit(TURN_END)),
    )
    targets = F.filter(
        F.transform("turns", lambda t, i: F.when(t["role"] == "assistant", i)), lambda i: i.isNotNull()
    )
    last = F.size("turns") - 1
    ends = let(targets, lambda found: F.when(F.array_contains(found, last), found).otherwise(F.array_append(found, last)))
    examples = conversations.select("conv_id", "turns", rendered.alias("rendered"), F.posexplode(ends).alias("example", "end"))
    target = F.element_at("turns", F.col("end") + 1)
    trained = target["role"] == "assistant"
    text = F.array_join(F.slice("rendered", F.lit(1), F.col("end") + 1), "")
    return examples.select(
        "conv_id",
        "example",
        text.alias("text"),
        (F.length(text) - F.length(target["text"]) - len(TURN_END)).cast("long").alias("loss_start"),
        F.when(trained, F.length(target["text"])).otherwise(0).cast("long").alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as ``array<struct<role, text>>``."""
    pieces = F.array_remove(F.split(text, r"<\|im_end\|>\n"), "")
    bodies = F.transform(pieces, lambda piece: F.substring(piece, F.lit(len(TURN_START) + 1), F.length(piece)))
    return F.transform(
        bodies,
        lambda body: F.struct(
            F.url_decode(F.substring_index(body, "\n", 1)).alias("role"),
            unescape_control(F.substring(body, F.instr(body, "\n") + 1, F.length(body))).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    ``conv_id``; ``n_turns`` and ``turns_sha256``: its turns, digested as role, line feed, text,
    line feed; ``loss_chars`` and ``loss_sha256``: the unescaped texts trained on, in order;
    ``formatted_chars``: code points of all its examples; ``n_examples``.
    """
    loss = unescape_control(F.substring("text", F.col("loss_start").cast("int") + 1, F.col("loss_length").cast("int")))
    read = examples.select("conv_id", "example", "text", loss.alias("loss"))
    gathered = read.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda e: e["loss"]), ""
        ).alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count(F.lit(1)).alias("n_examples"),
    )
    digest = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return gathered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(digest, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
