"""Chat formatting that can be read back without loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What opens and closes a turn of each role.  Every other role writes its name
# between NAME_OPEN and NAME_CLOSE and ends like OTHER_CLOSE.
MARKERS = {"system": ("<<SYS>>\n", "\n<</SYS>>\n"), "user": ("[INST] ", " [/INST]"),
           "assistant": (" ", " </s>")}
NAME_OPEN, NAME_CLOSE, OTHER_CLOSE = "<role>", "</role>", "</turn>"

# A control string is a first character and one of these endings.  Backslashes
# between the two are escapes: writing adds one, reading takes one away.
ENDINGS = r"/?INST\]|</?SYS>>|/?s>|/?role>|/turn>"
CONTROL = rf"[\[<](?:{ENDINGS})"

# The grammar of one turn: groups are the text of each kind of turn.
GRAMMAR = (r"(?s)<<SYS>>\n(.*?)\n<</SYS>>\n|\[INST\] (.*?) \[/INST\]"
           r"|<role>(.*?)</role>(.*?)</turn>| (.*?) </s>")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)({ENDINGS})", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)\\({ENDINGS})", r"$1$2$3")


def _opening(role: Column, name: Column) -> Column:
    out = F.concat(F.lit(NAME_OPEN), name, F.lit(NAME_CLOSE))
    for known, (start, _) in MARKERS.items():
        out = F.when(role == known, F.lit(start)).otherwise(out)
    return out


def _closing(role: Column) -> Column:
    out = F.lit(OTHER_CLOSE)
    for known, (_, end) in MARKERS.items():
        out = F.when(role == known, F.lit(end)).otherwise(out)
    return out


def _read_turn(turn: Column) -> Column:
    """Role and text of one rendered turn; null where its text holds a control string."""
    group = lambda i: F.regexp_extract(turn, GRAMMAR, i)
    case = lambda system, user, other, assistant: (
        F.when(turn.startswith("<<SYS>>"), system).when(turn.startswith("[INST]"), user)
        .when(turn.startswith(NAME_OPEN), other).otherwise(assistant))
    plain = lambda text: F.when(~text.rlike(CONTROL), unescaped(text))
    return F.struct(
        case(F.lit("system"), F.lit("user"), plain(group(3)), F.lit("assistant")).alias("role"),
        plain(case(group(1), group(2), group(4), group(5))).alias("text"))


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, in order."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(GRAMMAR), F.lit(0)), _read_turn)


def format_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``(conversation, segments, faithful)``.

    ``segments`` is an array of (text, loss): joined, the texts are the
    formatted conversation, and ``loss`` marks what the model learns to write,
    the assistant's texts.  Each turn is first rendered as it stands and read
    back by the parser; where role and text do not come back identical, their
    control strings are escaped.  ``faithful`` says that parsing the whole
    conversation gives back every turn.

    Turns are ordered by ``turn`` (null first), ties by role and text; repeated
    rows stay.  A null text or role counts as empty, rows without a
    conversation id form one conversation, and an empty table gives no rows.
    Other columns are not looked at.
    """
    turns = df.select(df[conversation].alias("conversation"), df[turn].alias("turn"),
                      F.coalesce(df[role], F.lit("")).alias("role"),
                      F.coalesce(df[text], F.lit("")).alias("text"))
    render = lambda name, body: F.concat(
        _opening(F.col("role"), name), body, _closing(F.col("role")))
    source = F.struct("role", "text")
    identical = F.coalesce(_read_turn(render(F.col("role"), F.col("text"))) == source, F.lit(False))
    write = lambda name: F.when(F.col("identical"), F.col(name)).otherwise(escaped(F.col(name)))
    piece = lambda body, loss: F.struct(body.alias("text"), loss.alias("loss"))
    rendered = (turns.withColumn("identical", identical).select(
        "conversation", "turn", "role", "text", F.array(
            piece(_opening(F.col("role"), write("role")), F.lit(False)),
            piece(write("text"), F.col("role") == "assistant"),
            piece(_closing(F.col("role")), F.lit(False))).alias("segments")))
    whole = (rendered.groupBy("conversation")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "segments"))).alias("turns"))
             .select("conversation", F.flatten("turns.segments").alias("segments"),
                     F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("source")))
    return whole.select(
        F.col("conversation").alias(conversation), "segments",
        F.coalesce(parse(F.array_join("segments.text", "")) == F.col("source"), F.lit(False))
        .alias("faithful"))


def conversation_digests(df: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    Covers the parsed turns (role, newline, text, newline each) and the text
    under the loss mask.
    """
    formatted = F.array_join("segments.text", "")
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learnt = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text))
    return (df.select(conversation, "faithful", formatted.alias("formatted"),
                      parse(formatted).alias("turns"), F.array_join(learnt, "").alias("learnt"))
            .select(conversation, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "faithful"))
