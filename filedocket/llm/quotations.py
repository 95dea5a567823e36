"""Convert message threads into dialogues in reply order, with quoted text removed.

Each message is split into the author's own text and its quotes by nesting level. Passages are normalised and
hashed, and quoted passages are joined to the message they first appeared in to infer each reply's parent.
No step collects a whole conversation in one task, and message texts are not shuffled until all links are resolved.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    floor,
    format_string,
    ifnull,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from filedocket.functions.ordering import ascending
from filedocket.llm.documents import releasing_shuffles
from filedocket.llm.texts import map_chunks, text_or_empty
from filedocket.operators.graphs import find_roots
from filedocket.operators.keyed import lookup, null_safe_join
from filedocket.operators.running import number_rows
from filedocket.session import materialize

# Dialogues with more messages than this are split into multiple parts.
MAX_MESSAGES_PER_PART = 256

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_MESSAGE_KEY = ["conv_id", "message_no"]
_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(r"\b(wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$")
_SENTENCE_BREAK = re.compile(r"[.!?]\s|[。！？]")
_WORD = re.compile(r"\w+")
_PASSAGE_TYPE = pa.struct([("level", pa.int32()), ("words", pa.string())])
_PARSED_MESSAGE_TYPE = pa.struct(
    [("text", pa.string()), ("passages", pa.list_(_PASSAGE_TYPE))]
)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link each message to the one it replies to, given ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns these four columns, with quotes stripped from ``text``, plus:

    * ``message_no``: the zero-based index in the conversation. Null turns sort last, and ties are broken
      by role and then by a hash of the text.
    * ``quotes``: for each quote ``level``, the earlier message in the conversation (``original``) that
      matches the most quoted characters. Ties go to the later message. Unmatched levels are omitted.
    * ``reply_to``: the original of the outermost matched level, falling back to the previous message.
    * ``dialogue`` and ``position``: the first reply to a message continues its dialogue, and each later
      reply starts a new one, identified by that reply's ``message_no``.
    * ``n_replies``: the number of replies to the message.

    Null text is treated as empty, and rows are then deduplicated on the four input columns. Rows with a null
    ``conv_id`` form one conversation. Texts are never truncated. Empty input gives empty output,
    and extra columns are ignored.
    """
    order = ascending("turn", "role", "text_hash")
    previous_no = when(col("message_no") > 0, col("message_no") - 1)
    with releasing_shuffles(messages.sparkSession):
        parsed = materialize(_parse_messages(messages))
        deduped = materialize(
            parsed.groupBy("conv_id", "turn", "role", "text_hash").agg(
                F.min("row").alias("row")
            )
        )
        numbered = materialize(
            number_rows(deduped, ["conv_id"], order, "message_no", start=0)
        )
        numbered = numbered.select("row", *_MESSAGE_KEY)
        passages = materialize(
            parsed.select("row", "passages").join(numbered, "row").drop("row")
        )
        links = materialize(
            null_safe_join(numbered, _resolve_quotes(passages), _MESSAGE_KEY)
            .withColumn("reply_to", ifnull(col("quotes")[0]["original"], previous_no))
            .withColumn("quotes", ifnull("quotes", array()))
        )
        positions = materialize(_assign_dialogue_positions(links).drop("conv_id"))
    return (
        parsed.select("row", "conv_id", "turn", "role", "text")
        .join(positions, "row")
        .drop("row")
    )


def build_dialogues(
    linked: DataFrame,
    *,
    template: str = CHAT_TEMPLATE,
    part_messages: int = MAX_MESSAGES_PER_PART
) -> DataFrame:
    """Format the output of :func:`link_quotations` as chats in which each message replies to the previous one.

    Returns one row per ``conv_id``, ``dialogue`` and ``part``, with ``n_messages``, ``n_linked`` (the number
    of messages linked by a quote), ``turns`` and ``transcript``. A dialogue that branches off another
    starts with a copy of its parent message. ``template`` is a format string that takes the role
    ("unknown" if null) and the text.
    """
    linked = materialize(linked)
    branch_starts = linked.where((col("position") == 0) & isnotnull("reply_to"))
    branch_parents = lookup(
        branch_starts.select(
            "conv_id",
            "dialogue",
            col("reply_to").alias("message_no"),
            lit(-1).alias("position"),
        ),
        linked.where(col("n_replies") > 1).select(
            *_MESSAGE_KEY, "turn", "role", "text"
        ),
        _MESSAGE_KEY,
        "inner",
    )
    message_index = col("position") + (col("dialogue") > 0).cast("int")
    formatted = format_string(template, ifnull("role", lit("unknown")), "text").alias(
        "formatted"
    )
    return (
        linked.unionByName(branch_parents, allowMissingColumns=True)
        .groupBy(
            "conv_id", "dialogue", floor(message_index / part_messages).alias("part")
        )
        .agg(
            count("*").alias("n_messages"),
            count_if(array_size("quotes") > 0).alias("n_linked"),
            sort_array(collect_list(struct("position", "turn", formatted))).alias(
                "messages"
            ),
        )
        .withColumns(
            {
                "turns": col("messages.turn"),
                "transcript": array_join("messages.formatted", ""),
            }
        )
        .drop("messages")
    )


def normalised_passages(paragraph: str) -> set[str]:
    """Return a paragraph's lines and sentences, each normalised to case-folded words joined by single spaces."""
    casefolded = unicodedata.normalize("NFKC", paragraph).casefold()
    passages = {*casefolded.split("\n"), *_SENTENCE_BREAK.split(casefolded)}
    return {" ".join(_WORD.findall(passage)) for passage in passages} - {""}


def parse_message(
    text: str, extract_passages: Callable[[str], set[str]] = normalised_passages
) -> tuple[str, list[tuple[int, str]]]:
    """Return the message text with quotes stripped, and its distinct normalised passages with their quote levels.

    Level 0 is the author's own text. Both sentences and lines are passages, so rewrapped and partial quotes
    still match. An attribution line such as "Ann wrote:" is stripped along with the quote it introduces.
    """
    lines = list(_iter_lines_with_quote_level(text))
    content_lines, next_level = [], 0
    for level, content in reversed(lines):
        if not (level < next_level and _ATTRIBUTION.search(content)):
            content_lines.append((level, content))
        next_level = level if content.strip() else next_level
    content_lines.reverse()

    passages = set()
    for (level, _), paragraph in groupby(
        content_lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        passages.update(
            (level, words)
            for words in extract_passages(
                "\n".join(line.strip() for _, line in paragraph)
            )
        )
    unquoted_lines = [content for level, content in content_lines if not level]
    unquoted_text = (
        text
        if len(unquoted_lines) == len(lines)
        else "\n".join(unquoted_lines).strip("\r\n")
    )
    return unquoted_text, sorted(passages)


def _iter_lines_with_quote_level(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level (leading ``>`` count) and content. Lines in fenced code blocks are not quotes."""
    in_code_block = False
    for line in text.split("\n"):
        prefix = "" if in_code_block else _QUOTE_MARKS.match(line)[0]
        in_code_block ^= line.lstrip().startswith("```") and line.count("```") == 1
        yield prefix.count(">"), line[len(prefix) :]


def _parse_chunk(chunk: pa.Array) -> pa.Array:
    # A thread's messages tend to be stored together, so the same paragraph recurs in a chunk at several quote levels.
    extract_passages = cache(normalised_passages)
    return pa.array(
        [parse_message(text, extract_passages) for text in chunk.to_pylist()],
        _PARSED_MESSAGE_TYPE,
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message and assign it a unique ``row`` id. Passages are hashed together with ``conv_id``."""

    def hash_passage(passage: Column) -> Column:
        level = passage["level"].alias("level")
        words = passage["words"]
        return struct(
            level, xxhash64("conv_id", words).alias("hash"), length(words).alias("size")
        )

    parsed = map_chunks(
        text_or_empty(),
        lambda: _parse_chunk,
        from_arrow_type(_PARSED_MESSAGE_TYPE).simpleString(),
    )
    return (
        messages.select(
            "conv_id",
            "turn",
            "role",
            xxhash64(text_or_empty()).alias("text_hash"),
            parsed.alias("parsed"),
        )
        .withColumns(
            {
                "text": col("parsed.text"),
                "passages": transform("parsed.passages", hash_passage),
            }
        )
        .drop("parsed")
        .withColumn("row", monotonically_increasing_id())
    )


def _resolve_quotes(messages: DataFrame) -> DataFrame:
    """Return ``quotes`` for each message with a matched quote. A passage is joined only to its first occurrence."""
    # Hashes are never null, but making the column non-nullable lets the join reuse the aggregation's shuffle.
    passages = messages.select(*_MESSAGE_KEY, inline("passages")).fillna({"hash": 0})
    originals = (
        passages.where("level = 0")
        .groupBy("hash")
        .agg(F.min("message_no").alias("original"))
    )
    return (
        lookup(passages.where("level > 0"), originals, ["hash"], "inner")
        .where(col("original") < col("message_no"))
        .groupBy(*_MESSAGE_KEY, "level", "original")
        .agg(F.sum("size").alias("size"))
        .repartition(*_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY, "level")
        .agg(F.max(struct("size", "original"))["original"].alias("original"))
        .groupBy(*_MESSAGE_KEY)
        .agg(sort_array(collect_list(struct("level", "original"))).alias("quotes"))
    )


def _assign_dialogue_positions(links: DataFrame) -> DataFrame:
    """Add each message's ``dialogue``, ``position`` and ``n_replies`` by following chains of first replies."""
    reply_stats = materialize(
        links.where(isnotnull("reply_to"))
        .groupBy("conv_id", "reply_to")
        .agg(F.min("message_no").alias("first_reply"), count("*").alias("n_replies"))
        .withColumnRenamed("reply_to", "message_no")
    )
    first_reply_key = struct("conv_id", col("first_reply").alias("message_no"))
    roots = find_roots(
        reply_stats.select(
            first_reply_key.alias("node"), struct(*_MESSAGE_KEY).alias("parent")
        )
    )
    links_with_roots = null_safe_join(
        links, roots.select("node.*", "root", "hops"), _MESSAGE_KEY
    )
    return null_safe_join(links_with_roots, reply_stats, _MESSAGE_KEY).select(
        *links.columns,
        ifnull("root.message_no", "message_no").alias("dialogue"),
        zeroifnull("hops").alias("position"),
        zeroifnull("n_replies").alias("n_replies"),
    )
