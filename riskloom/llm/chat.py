"""Chat template formatting for fine-tuning, with round-trip validation. Uses only built-in Spark functions.

    conversation := "<s>" turn*
    turn         := "<<SYS>>" text "<</SYS>>" | "[INST]" text "[/INST]" | "[REPLY]" text "</s>"
                  | "[TURN]" url-encoded-role ":" text "[/TURN]"

The parser splits on control strings and decodes three escape sequences. Each turn is first rendered unescaped, then
with progressively more escaping until it round-trips, so text that needs no escaping is left unchanged.
"""

import re
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
# Opening and closing delimiters for each known role, and the fallback for any other role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
DEFAULT_DELIMITERS = ("[TURN]", "[/TURN]")
TRAINED_ROLE = "assistant"
# Replacements for the first character of a control string or escape sequence. The ampersand must be unescaped last.
ESCAPES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(
        delimiter
        for pair in (*ROLE_DELIMITERS.values(), DEFAULT_DELIMITERS)
        for delimiter in pair
    ),
)


def format_conversations(
    df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate turns into one formatted row per conversation: ``conv_id, formatted, loss_spans, n_escaped``.

    ``loss_spans`` holds the 0-based ``start`` and the ``length``, in code points of ``formatted``, of each assistant
    text. ``n_escaped`` counts the turns that needed escaping. Turns are escaped before the shuffle, and each
    conversation is aggregated once to build its text. The result is parsed again, and the job fails if it doesn't
    match the source turns.

    Turn numbers are used only for ordering: nulls sort last, ties are broken by role and text, and duplicate rows are
    preserved. A null text or role is treated as empty, and long texts and conversations are not truncated. Rows with
    a null conversation id form one conversation. Empty input gives empty output, and other columns are ignored.
    """
    turn = F.col(turn_col).cast("long")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in (role_col, text_col)
    )
    source = F.struct(
        F.make_valid_utf8(role).alias("role"), F.make_valid_utf8(text).alias("text")
    )
    turns_df = df.select(
        F.col(id_col).alias("conv_id"), turn.alias("turn"), source.alias("source")
    )
    # Keep the escaped text only when it differs from the source, so most texts aren't duplicated in the shuffle.
    escaped = _evaluate_once(
        _escape_minimally(F.col("source")),
        lambda content: F.when(content != F.col("source.text"), content),
    )
    turns_df = turns_df.withColumn("escaped", escaped).repartition("conv_id")
    content = F.coalesce("escaped", "source.text")
    turns_df = turns_df.withColumn(
        "rendered", _render_turn(F.col("source.role"), content)
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "source"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    turns_df = turns_df.withColumn(
        "offset",
        F.coalesce(F.sum(F.length("rendered")).over(preceding_window), F.lit(0))
        + len(BOS_TOKEN),
    )
    span = F.struct(
        (F.col("offset") + len(ROLE_DELIMITERS[TRAINED_ROLE][0])).alias("start"),
        F.length(content).cast("long").alias("length"),
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "rendered", "source"))).alias(
            "turns"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("source.role") == TRAINED_ROLE, span))
        ).alias("loss_spans"),
        F.count("escaped").alias("n_escaped"),
    )
    conversations_df = conversations_df.withColumn(
        "formatted", F.concat(F.lit(BOS_TOKEN), F.array_join("turns.rendered", ""))
    )
    error = F.raise_error(
        F.format_string(
            "Conversation %s cannot be parsed back", F.col("conv_id").cast("string")
        )
    )
    validated = F.when(
        parse(F.col("formatted")) == F.col("turns.source"), F.col("formatted")
    ).otherwise(error)
    return conversations_df.select(
        "conv_id", validated.alias("formatted"), "loss_spans", "n_escaped"
    )


def parse(formatted: Column) -> Column:
    """Parse a formatted conversation into structs of ``role`` and unescaped ``text``. Returns null if malformed."""

    def parse_tokens(tokens: Column) -> Column:
        openers = F.filter(tokens, lambda _, index: index % 2 == 1)
        closers = F.filter(tokens, lambda _, index: (index % 2 == 0) & (index > 0))
        return _evaluate_once(
            F.zip_with(openers, closers, _parse_turn),
            lambda turns: F.when(
                (F.get(tokens, 0) == BOS_TOKEN) & F.forall(turns, F.isnotnull), turns
            ),
        )

    return _evaluate_once(
        F.split(formatted, f"(?={_regex_alternation(CONTROL_STRINGS)})"), parse_tokens
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the preceding character, because decoding would strip a byte order mark at the start of the span.
        prefixed_text = F.decode(
            F.substr(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4), "UTF-32"
        )
        return _unescape(F.substr(prefixed_text, F.lit(2)))

    # UTF-32 is fixed-width, so spans can be sliced by byte offset without scanning from the start of the text.
    return _evaluate_once(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.transform(loss_spans, lambda span: extract_span(utf32, span)),
    )


def audit_conversations(conversations_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of the turns and loss text, using only the formatted text and loss spans."""
    formatted = F.col("formatted")
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "")
    return conversations_df.withColumns(
        {"turns": parse(formatted), "learned": loss_text}
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _escape_minimally(source: Column) -> Column:
    """Return the least-escaped form of a turn's text that round-trips through the parser."""
    text = source["text"]
    ampersand_escaped = F.regexp_replace(
        text, f"(?={_regex_alternation(ESCAPES.values())})&", ESCAPES["&"]
    )

    def validate_round_trip(content: Column) -> Column:
        parsed = parse(
            F.concat(F.lit(BOS_TOKEN), _render_turn(source["role"], content))
        )
        return F.when(parsed == F.array(source), content)

    return F.coalesce(
        *map(
            validate_round_trip,
            (text, _escape_controls(text), _escape_controls(ampersand_escaped)),
        )
    )


def _escape_controls(text: Column) -> Column:
    for first_char in sorted({control[0] for control in CONTROL_STRINGS}):
        suffixes = (
            control[1:] for control in CONTROL_STRINGS if control[0] == first_char
        )
        text = F.regexp_replace(
            text,
            f"{re.escape(first_char)}(?={_regex_alternation(suffixes)})",
            ESCAPES[first_char],
        )
    return text


def _unescape(content: Column) -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(ESCAPES[char]), F.lit(char)),
        ESCAPES,
        content,
    )


def _render_turn(role: Column, content: Column) -> Column:
    opener = F.concat(F.lit(DEFAULT_DELIMITERS[0]), F.url_encode(role), F.lit(":"))
    closer = F.lit(DEFAULT_DELIMITERS[1])
    for name, (prefix, suffix) in ROLE_DELIMITERS.items():
        opener = F.when(role == name, prefix).otherwise(opener)
        closer = F.when(role == name, suffix).otherwise(closer)
    return F.concat(opener, content, closer)


def _parse_turn(opened: Column, closer: Column) -> Column:
    """Parse a turn from its opening token (delimiter plus content) and closing token. Returns null on a mismatch."""

    def match_turn(
        delimiters: tuple[str, str], role: Column, prefix_length: Column
    ) -> Column:
        turn = F.struct(
            role.alias("role"),
            _unescape(F.substr(opened, prefix_length + 1)).alias("text"),
        )
        return F.when(
            opened.startswith(delimiters[0])
            & (closer == delimiters[1])
            & (prefix_length > 0)
            & role.isNotNull(),
            turn,
        )

    known_role_matches = [
        match_turn(pair, F.lit(role), F.lit(len(pair[0])))
        for role, pair in ROLE_DELIMITERS.items()
    ]
    custom_role = F.try_url_decode(
        F.substr(
            F.substring_index(opened, ":", 1), F.lit(len(DEFAULT_DELIMITERS[0]) + 1)
        )
    )
    return F.coalesce(
        *known_role_matches,
        match_turn(DEFAULT_DELIMITERS, custom_role, F.instr(opened, ":")),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark doesn't eliminate subexpressions in array functions."""
    return F.get(F.transform(F.array(value), func), 0)


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
