"""Format conversations as training transcripts and parse them back, using only Spark SQL functions.

    <|im_start|>user
    first message<|im_sep|>second message<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Consecutive turns with the same role are merged into one block. In message text, `<|` is escaped by
inserting a backslash between the two characters, in addition to any already there. This prevents
special-token injection and keeps the escaping reversible. Roles are URL-encoded for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.operators.joins import with_join_hint
from barcube.operators.numbering import number_within_groups

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PIECE = 512
TRAINED_ROLE = "assistant"
_TURN_SORT_KEYS = ("unnumbered", "turn", "role", "text")


def format_conversations(
    turns: DataFrame, turns_per_piece: int = TURNS_PER_PIECE
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as `conv_id`, `piece`, `formatted` and `loss_spans`.

    `loss_spans` holds the zero-based (`start`, `end`) code point offsets of the assistant's messages in
    `formatted`. Conversations are split into pieces of at most `turns_per_piece` turns to bound memory
    per task. Concatenating the pieces in order yields the same transcript regardless of the split points.
    If a piece starts inside a block, `open_role` holds that block's role.

    Null roles and texts are treated as empty strings. Rows with a null `turn` sort last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns, and rows with a null `conv_id` form
    one conversation. Texts are never truncated, extra columns are ignored regardless of their names, and
    empty input produces empty output.
    """
    unsplit_df, split_df = _assign_pieces(turns, turns_per_piece)
    return _format_pieces(
        unsplit_df if split_df is None else unsplit_df.unionByName(split_df)
    )


def parse_turns(
    formatted: Column | str, open_role: Column | str | None = None
) -> Column:
    """Parse a transcript, or one piece of it, into an array of (`role`, `text`) turns."""

    def parse_block(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        body = F.substr(F.substring_index(block, END, 1), F.length(header) + 2)
        return F.transform(
            _split(body, SEPARATOR),
            lambda text: F.struct(
                F.url_decode(header).alias("role"), unescape(text).alias("text")
            ),
        )

    if open_role is not None:
        formatted = F.coalesce(
            F.concat(
                _header(open_role), F.substr(formatted, F.lit(len(SEPARATOR) + 1))
            ),
            formatted,
        )
    return F.flatten(
        F.transform(F.filter(_split(formatted, START), lambda _, i: i > 0), parse_block)
    )


def loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Unescape and concatenate the text covered by the loss mask, with no separator between spans."""
    span_texts = F.transform(
        loss_spans,
        lambda s: unescape(F.substring(formatted, s.start + 1, s.end - s.start)),
    )
    return F.array_join(span_texts, "")


def transcript_digests(
    turns: DataFrame, turns_per_piece: int = TURNS_PER_PIECE
) -> DataFrame:
    """Round-trip conversations through formatting and parsing, and return one row of digests for each.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each turn's newline-terminated role and text),
    `loss_chars` and `loss_sha256` (of the `loss_text`), and `formatted_chars`. Partial SHA-256 digests
    can't be merged, so a long conversation is reassembled before hashing and its text must fit in one task.
    """
    unsplit_df, split_df = _assign_pieces(turns, turns_per_piece)
    parsed = _parse_pieces(_format_pieces(unsplit_df)).drop("piece")
    if split_df is not None:
        sorted_pieces_sql = "array_sort(collect_list(struct(piece, said, learned)))"
        reassembled = summarize(
            _parse_pieces(_format_pieces(split_df)),
            ["conv_id"],
            n_turns="sum(n_turns)",
            said=f"array_join({sorted_pieces_sql}.said, '')",
            learned=f"array_join({sorted_pieces_sql}.learned, '')",
            formatted_chars="sum(formatted_chars)",
        )
        parsed = parsed.unionByName(reassembled)
    return parsed.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
    )


def escape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", r"<$1")


def _assign_pieces(
    turns: DataFrame, turns_per_piece: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each turn a `piece`, and return the turns of unsplit and of split conversations separately.

    The second result is None if no conversation is split. Each piece also gets boundary rows with the
    roles of the turns just before and after it. These have `side` -1 or 1; the piece's own turns have 0.
    """
    df = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_convs = with_join_hint(
        summarize(df, ["conv_id AS long_id"], turns="count(*)").filter(
            f"turns > {turns_per_piece}"
        )
    )
    if long_convs.isEmpty():
        return derive(df, piece="0L", side="0"), None
    unsplit_df, split_df = (
        df.join(long_convs, F.expr("conv_id <=> long_id"), how)
        for how in ("anti", "semi")
    )
    numbered = number_within_groups(
        derive(split_df, conversation="struct(conv_id)"),
        ["conversation"],
        _TURN_SORT_KEYS,
    )
    source_piece, target_piece = (
        f"({position} - 1) DIV {turns_per_piece}"
        for position in ("row_no", "row_no - side")
    )
    sides = f"filter(array(-1, 0, 1), side -> side = 0 OR row_no - side BETWEEN 1 AND row_total AND {target_piece} != {source_piece})"
    assigned = derive(
        derive(numbered, side=f"explode({sides})"),
        piece=target_piece,
        text="IF(side = 0, text, NULL)",
    )
    return derive(unsplit_df, piece="0L", side="0"), assigned.select(
        *df.columns, "piece", "side"
    )


def _format_pieces(df: DataFrame) -> DataFrame:
    pieces = summarize(
        df,
        ["conv_id", "piece"],
        turns=f"sort_array(collect_list(IF(side = 0, struct({', '.join(_TURN_SORT_KEYS)}), NULL)))",
        role_before="max(IF(side = -1, role, NULL))",
        role_after="max(IF(side = 1, role, NULL))",
    )
    pieces = derive(pieces, blocks=_merge_roles("turns"))
    pieces = derive(pieces, parts=F.flatten(F.transform("blocks", _block_parts)))
    return pieces.select(
        "conv_id",
        "piece",
        F.expr(
            "array_join(transform(parts, p -> concat(p.before, p.text, p.after)), '') AS formatted"
        ),
        _loss_spans("parts").alias("loss_spans"),
        F.expr("IF(turns[0].role = role_before, role_before, NULL) AS open_role"),
    )


def _merge_roles(turns_col: str) -> Column:
    """Merge consecutive turns with the same role into (`role`, `texts`) blocks."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        is_same_role = last_block.role == turn.role
        texts = F.when(
            is_same_role, F.array_append(last_block.texts, turn.text)
        ).otherwise(F.array(turn.text))
        closed_blocks = F.when(
            is_same_role, F.slice(blocks, 1, F.size(blocks) - 1)
        ).otherwise(blocks)
        return F.array_append(
            closed_blocks, F.struct(turn.role.alias("role"), texts.alias("texts"))
        )

    return F.aggregate(
        turns_col,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _header(role: Column | str) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def _block_parts(block: Column, number: Column) -> Column:
    """Escape each text in a block and attach its leading and trailing markers. `number` is its index in `blocks`."""
    needs_header = (number > 0) | ~block.role.eqNullSafe(F.col("role_before"))
    needs_end_marker = (number < F.size("blocks") - 1) | ~block.role.eqNullSafe(
        F.col("role_after")
    )
    return F.transform(
        block.texts,
        lambda text, i: F.struct(
            F.when((i == 0) & needs_header, _header(block.role))
            .otherwise(SEPARATOR)
            .alias("before"),
            escape(text).alias("text"),
            F.when((i == F.size(block.texts) - 1) & needs_end_marker, END)
            .otherwise("")
            .alias("after"),
            (block.role == TRAINED_ROLE).alias("trained"),
        ),
    )


def _loss_spans(parts_col: str) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc.at + F.length(part.before)
        end = start + F.length(part.text)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(part.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((end + F.length(part.after)).alias("at"), spans.alias("spans"))

    initial_value = F.expr(
        "struct(0L AS at, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return F.aggregate(
        parts_col, initial_value, accumulate_spans, lambda acc: acc.spans
    )


def _parse_pieces(pieces: DataFrame) -> DataFrame:
    parsed = derive(
        pieces,
        turns=parse_turns("formatted", "open_role"),
        learned=loss_text("formatted", "loss_spans"),
    )
    return parsed.selectExpr(
        "conv_id",
        "piece",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS said",
        "learned",
        "bigint(length(formatted)) AS formatted_chars",
    )


def _split(text: Column | str, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")
