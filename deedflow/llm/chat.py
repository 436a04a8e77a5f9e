"""Chat records of many layouts as canonical turns, and turns as training text.

A record's layout is recognised by a fingerprint: the hash of its nested field
paths.  Each known fingerprint selects a declarative mapping that turns the
record into (role, text) turns; a new layout is one more entry in ``LAYOUTS``.

The training text marks every turn with control strings.  Wherever a text itself
holds something like a control string it is escaped, reversibly, so the turns
can be read back from the training text and no text can fake a turn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """``paths``: the record's field paths, sorted; ``turns``: SQL over the parsed ``record`` that gives its turns."""

    name: str
    paths: str
    turns: str


def _listed(name: str, field: str, role: str, text: str, role_sql: str = "m.role") -> Layout:
    """Records with a list of messages."""
    kind = f"array<struct<{role} string, {text} string>>"
    listed = f"variant_get(record, '$.{field}', '{kind}')"
    fields = ", ".join(f"{f}: *" for f in sorted((role, text)))
    body = f"transform({listed}, m -> struct({role_sql.replace('m.role', f'm.`{role}`')} AS role, m.`{text}` AS text))"
    return Layout(name, f"OBJECT<{field}: ARRAY<OBJECT<{fields}>>>", body)


def _exchange(name: str, **roles: str) -> Layout:
    """Flat records with a field per turn; ``roles`` gives each field's role, in the turns' order."""
    fields = ", ".join(f"{f}: *" for f in sorted(roles))
    turns = ", ".join(f"struct('{role}' AS role, variant_get(record, '$.{field}', 'string') AS text)" for field, role in roles.items())
    return Layout(name, f"OBJECT<{fields}>", f"array({turns})")


SPEAKERS = "CASE m.role WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.role END"
LAYOUTS = [
    _listed("messages", "messages", "role", "content"),
    _listed("turns", "turns", "role", "text"),
    _listed("conversations", "conversations", "from", "value", SPEAKERS),
    _exchange("prompt and response", prompt="user", response="assistant"),
    _exchange("prompt and completion", prompt="user", completion="assistant"),
    _exchange("question and answer", question="user", answer="assistant"),
    _exchange("system, question and answer", system="system", question="user", answer="assistant"),
    _exchange("instruction", instruction="user", output="assistant"),
    _exchange("instruction with input", instruction="system", input="user", output="assistant"),
]


def field_paths(record: Column) -> Column:
    """The nested field names of a parsed record, sorted, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r"(: |ARRAY<)(?!OBJECT<|ARRAY<)[A-Z]+(?:\([0-9,]+\))?", "$1*")


def canonical_turns(records: DataFrame, json: str = "record", layouts: list[Layout] | None = None) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` (role, text) read from the JSON text in column ``json``.

    Null texts and roles become empty.  A record that is null, isn't JSON or has
    an unknown layout keeps its row, with a null layout and null turns, so that
    ``unknown_layouts`` can report it.
    """
    layouts = LAYOUTS if layouts is None else layouts
    others = [c for c in records.columns if c not in ("layout", "turns")]
    parsed = records.select(*[F.col(f"`{c}`") for c in others], F.struct(F.try_parse_json(F.col(json)).alias("record")).alias("__parsed"))
    parsed = parsed.withColumn("__print", F.xxhash64(field_paths(F.col("__parsed.record"))))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        same = F.col("__print") == F.xxhash64(F.lit(layout.paths))
        name = F.when(same, F.lit(layout.name)).otherwise(name)
        turns = F.when(same, F.expr(layout.turns.replace("record,", "__parsed.record,")).cast(TURNS)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(*[F.coalesce(t[f], F.lit("")).alias(f) for f in ("role", "text")]))
    return parsed.select(*[F.col(f"`{c}`") for c in others], name.alias("layout"), filled.alias("turns"))


def unknown_layouts(records: DataFrame, json: str = "record") -> DataFrame:
    """Field paths of records that no layout fits, with their counts; null paths: not JSON."""
    unread = canonical_turns(records, json).where("layout IS NULL")
    return unread.groupBy(field_paths(F.try_parse_json(F.col(json))).alias("paths")).count()


def gather_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id`` and ``turns`` of a table with a row per turn.

    Turns follow their number, equal numbers their role and text; repeated rows
    stay; null roles and texts become empty.
    """
    said = F.struct(
        F.col(turn).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    )
    in_order = F.sort_array(F.collect_list(said))
    turns = F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(F.col(conversation).alias("conv_id")).agg(turns.alias("turns"))


def escape(text: Column) -> Column:
    """One backslash more between any "<" and "|" that have only backslashes between them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Reverses ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at its line's end, so line ends inside it are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chat(chats: DataFrame, turns: str = "turns", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``chats`` with ``segments`` (text, in_loss) and ``formatted``, the segments in a row.

    A model is trained to predict the segments with ``in_loss``: the escaped
    texts of the roles in ``learn``.  No turns give an empty text.
    """

    def parts(t: Column) -> Column:
        opening = F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("in_loss"))
        return F.array(
            segment(opening, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*learn)),
            segment(F.lit(END + "\n"), F.lit(False)),
        )

    segments = F.flatten(F.transform(F.coalesce(F.col(turns), F.array().cast(TURNS)), parts))
    kept = [F.col(f"`{c}`") for c in chats.columns if c not in ("segments", "formatted")]
    return chats.select(*kept, segments.alias("segments")).withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as they were before formatting."""
    marked = F.split(formatted, r"<\|im_start\|>")
    bodies = F.slice(marked, 2, F.greatest(F.size(marked) - 1, F.lit(0)))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.length(role) + 2, F.length(body) - F.length(role) - 1 - len(END + "\n"))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(bodies, turn)


def loss_text(segments: Column) -> Column:
    """All text that a model learns to predict, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
